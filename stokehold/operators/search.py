"""Free-text retrieval over stored troubleshooting rows.

A stored row is a document: its table's title, its header names and its
cells. Terms are lower-cased words plus the character bigrams of each word,
so Korean compounds ('급수펌프') match spaced spellings ('급수 펌프').
Rows are scored by the summed inverse document frequency of the question
terms they contain. Document frequencies are computed only for the question's
terms: the exploded row terms are filtered against the (tiny, broadcast)
question-term list before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def terms(text: Column) -> Column:
    """Distinct search terms of a text: words and their character bigrams."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    bigrams = F.flatten(F.transform(
        words, lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w) - 1, F.lit(1))),
                                     lambda i: F.substring(w, i, 2))))
    return F.array_distinct(F.concat(words, bigrams))


def search_rows(catalog: DataFrame, rows: DataFrame, question: str, k: int = 10) -> DataFrame:
    """The ``k`` stored rows most relevant to ``question`` (top-k is the feature)."""
    spark = rows.sparkSession
    docs = rows.join(catalog.select("table_name", "headers"), "table_name").select(
        "table_name", "id", "headers", "cells",
        terms(F.concat_ws(" ", "table_name", F.concat_ws(" ", "headers"),
                          F.concat_ws(" ", "cells"))).alias("terms"))
    asked = (spark.createDataFrame([(question,)], "q string")
             .select(F.explode(terms(F.col("q"))).alias("term")).distinct())
    n_docs = docs.select(F.greatest(F.count(F.lit(1)), F.lit(1)).cast("double")).scalar()
    hits = (docs.select("table_name", "id", F.explode("terms").alias("term"))
            .join(F.broadcast(asked), "term"))
    idf = (hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
           .select("term", F.log(F.lit(1.0) + n_docs / F.col("df")).alias("idf")))
    scores = (hits.join(F.broadcast(idf), "term").groupBy("table_name", "id")
              .agg(F.sum("idf").alias("score"), F.count(F.lit(1)).alias("matched_terms")))
    top = scores.orderBy(F.desc("score"), "table_name", "id").limit(k)
    ranked = top.join(docs.select("table_name", "id", "headers", "cells"), ["table_name", "id"])
    return ranked.select(
        F.row_number().over(_rank_window()).cast("long").alias("rank"),
        F.lit(question).alias("question"), "table_name", "id",
        F.round("score", 6).alias("score"), F.col("matched_terms").cast("long"), "headers", "cells")


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.desc("score"), "table_name", "id")
