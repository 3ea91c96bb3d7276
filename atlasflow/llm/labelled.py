"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, size: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The whole texts and labels of up to ``size`` rows of ``labels``, chosen by a hash of the id.

    The same rows are chosen each time.  Rows without an id or label are left
    out, and so are ids that ``docs`` lacks.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(size))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label"))
