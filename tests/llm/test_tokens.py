import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS, prose
from tillroll.llm import packing, tokenfiles
from tillroll.llm.huffman import HuffmanCode, code_lengths
from tillroll.llm.tokens import WordEncoder, portions
from tillroll.sources import storage


@pytest.fixture(scope="module")
def plain_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()


def test_encoder_equals_the_tokenizer(tokenizer_path, plain_ids):
    texts = [*ODD_TEXTS, prose(1, 500), "a<|endoftext|>b <|startoftext|> c", "don't I'LL 12ab_c é é ́x"]
    texts += [" ÀÉÎ, ǅ ǆ! İstanbul x\x1cy a\u00a0b c\u2003d ", "ŒUVRE;;? l'été", "<|endoftext|>", "." * 70]
    encoder = WordEncoder(tokenizer_path)
    for some in (texts, texts[::-1], texts[1:2], []):
        assert [i + b"\1\0\0\0" for i in encoder.encode(pa.array(some, pa.string()))] == [plain_ids(t) for t in some]


def test_portions_hold_every_row_once():
    batch = pa.record_batch({"text": [None, "a" * 30, "", "b" * 5, "c" * 99, "d", None]})
    some = list(portions(batch, 20))
    assert len(some) > 2 and pa.Table.from_batches(some).equals(pa.Table.from_batches([batch]))
    assert list(portions(batch.slice(0, 0))) == []


@pytest.mark.parametrize("limit", [5, 8, 16])
def test_huffman_round_trip_and_limit(limit):
    draw = np.random.default_rng(limit)
    counts = np.concatenate([[0, 0], 2 ** np.arange(25), [1, 1, 1]])
    lengths = code_lengths(counts, limit)
    assert lengths.max() <= limit and (lengths[counts == 0] == 0).all()
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    code = HuffmanCode(lengths)
    for size in (0, 1, 127, 128, 129, 5000):
        ids = draw.choice(np.flatnonzero(counts), size)
        assert (code.decode(*code.encode(ids), size) == ids).all()


def test_huffman_without_a_tight_limit_is_optimal():
    assert code_lengths(np.array([5, 9, 12, 13, 16, 45]), 16).tolist() == [4, 4, 3, 3, 3, 1]
    assert code_lengths(np.array([0, 7]), 16).tolist() == [0, 1]


def test_token_files_round_trip(spark, odd_documents, tokenizer_path, plain_ids):
    folder = storage.new_run_folder(spark, "test-tokens")
    tokenfiles.write_tokens(odd_documents, folder, tokenizer_path)
    got = sorted((r.start, r.doc_id, bytes(r.ids)) for r in tokenfiles.read_tokens(spark, folder).collect())
    rows = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start, want = 0, []
    for row in rows:
        want.append((start, row.doc_id, plain_ids(row.text)))
        start += len(want[-1][2]) // 4
    assert got == want


def test_token_files_of_an_empty_table(spark, odd_documents, tokenizer_path):
    folder = storage.new_run_folder(spark, "test-tokens")
    tokenfiles.write_tokens(odd_documents.where("false"), folder, tokenizer_path)
    assert tokenfiles.read_tokens(spark, folder).count() == 0


def key(doc_id):
    return -1 if doc_id is None else doc_id


def test_packing_places_each_token_once(odd_documents, tokenizer_path, plain_ids):
    pieces = packing.pack_documents(odd_documents, tokenizer_path).collect()
    whole = sorted((key(r.doc_id), plain_ids(r.text)) for r in odd_documents.collect())
    assert sum(p.length for p in pieces) == sum(len(i) // 4 for _, i in whole)
    by_id = dict(whole)
    copies = {i: sum(1 for j, _ in whole if j == i) for i in by_id}
    covered = {}
    for p in pieces:
        ids = by_id[key(p.doc_id)]
        assert p.doc_tokens == len(ids) // 4
        assert p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)])
        for t in range(p.start, p.start + p.length):
            covered[key(p.doc_id), t] = covered.get((key(p.doc_id), t), 0) + 1
    assert covered == {(i, t): copies[i] for i, ids in by_id.items() for t in range(len(ids) // 4)}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.context_size))
    steps = {}
    for parts in sequences.values():
        at = 0
        for offset, length, size in sorted(parts):
            assert offset == at
            at += length
        assert at == size <= 2048 and size & (size - 1) == 0
    for p in {(p.sequence_id, p.step_group, p.context_size) for p in pieces}:
        steps.setdefault(p[1], []).append(p[2])
    assert all(len(set(s)) == 1 and sum(s) <= packing.STEP_TOKENS for s in steps.values())


def test_packing_an_empty_table(odd_documents, tokenizer_path):
    assert packing.pack_documents(odd_documents.where("false"), tokenizer_path).count() == 0
