"""Jobs: each takes a Spark session and the folder of source tables and returns a DataFrame.

Jobs that must persist their result write it under a fresh folder in the
cluster's shared checkpoint location and return what they read back.
"""
