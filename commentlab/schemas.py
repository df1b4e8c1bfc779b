"""Declared schemas of the forum tables.

Raw dumps are read with these schemas so that a field missing from a line
comes out NULL and types never depend on which lines a sample happened to
contain.
"""

from pyspark.sql import types as T

GILDINGS = T.StructType(
    [
        T.StructField("gid_1", T.IntegerType()),
        T.StructField("gid_2", T.IntegerType()),
        T.StructField("gid_3", T.IntegerType()),
    ]
)

COMMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("community_id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("controversiality", T.IntegerType()),
        T.StructField("gilded", T.IntegerType()),
        T.StructField("gildings", GILDINGS),
        T.StructField("edited", T.StringType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("stickied", T.BooleanType()),
    ]
)

SUBMISSIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("community_id", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("stickied", T.BooleanType()),
    ]
)

# The hand-label file: every column is text, as read from CSV without
# type inference.
LABELS = T.StructType(
    [
        T.StructField("input_id", T.StringType()),
        T.StructField("label_one", T.StringType()),
        T.StructField("label_two", T.StringType()),
        T.StructField("label_main", T.StringType()),
    ]
)

COMMENT_COLUMNS = [f.name for f in COMMENTS.fields]
SUBMISSION_COLUMNS = [f.name for f in SUBMISSIONS.fields]
LABEL_COLUMNS = [f.name for f in LABELS.fields]
