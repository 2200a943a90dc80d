import random
from itertools import product

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tillroll.llm import shards
from tillroll.sources import storage


def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark):
    for dimensions, bits in [(2, 3), (3, 2), (4, 1)]:
        cells = [tuple(c) for c in product(range(1 << bits), repeat=dimensions)]
        grid = spark.createDataFrame(cells, ", ".join(f"c{i} int" for i in range(dimensions)))
        placed = shards.with_curve_place(grid, [F.col(c) for c in grid.columns], bits, "place").collect()
        along = [r[:-1] for r in sorted(placed, key=lambda r: r.place)]
        assert sorted(r.place for r in placed) == list(range(len(cells)))
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(along, along[1:]))


def test_every_row_is_stored_once_in_equal_shards(spark, odd_documents):
    documents = odd_documents.withColumns({"shard": F.lit("old"), "size": F.length("text")})
    folder = storage.new_run_folder(spark, "test-shards")
    shards.write_shards(documents, ["source", "size"], 7, folder)
    stored = shards.read_shards(spark, folder, documents.schema)
    assert stored.columns == ["doc_id", "text", "source", "size", "slot", "shard"]
    rows = stored.collect()
    assert sorted(map(str, (r[:4] for r in rows))) == sorted(map(str, (r[:3] + r[4:] for r in documents.collect())))
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_few_or_no_rows(spark, odd_documents):
    for n in (0, 3):
        folder = storage.new_run_folder(spark, "test-shards")
        shards.write_shards(odd_documents.limit(n), ["source"], 5, folder)
        assert shards.read_shards(spark, folder, odd_documents.schema).count() == n


def test_filters_on_any_column_skip_most_shards(spark):
    draw = random.Random(8)
    rows = [(i, prose(i, 3), draw.choice("abcdefgh"), draw.randrange(1000), draw.randrange(1000)) for i in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, age int")
    folder = storage.new_run_folder(spark, "test-shards")
    shards.write_shards(documents, ["source", "size", "age"], 64, folder)
    ranges = shards.read_shards(spark, folder, documents.schema).groupBy("shard").agg(
        *[f(c).alias(f"{n}_{c}") for c in ("source", "size", "age") for n, f in (("low", F.min), ("high", F.max))]
    )
    for wanted in ("source = 'c'", "size = 700", "age = 150"):
        column, value = wanted.split(" = ")
        assert ranges.where(f"low_{column} <= {value} and high_{column} >= {value}").count() <= 32, wanted
