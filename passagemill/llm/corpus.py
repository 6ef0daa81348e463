"""A document table wrapper shared by the operators that compare documents."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, struct, when

from passagemill.llm.stored import Stored
from passagemill.plans.skew import skew_join


class Corpus:
    """Exposes one text per integer id and joins per-id results back to the input rows.

    Rows with the same id and text count as one document and share its result. Rows with a null id
    are excluded from processing. If an id has several texts, only the maximum text is processed.
    """

    def __init__(self, rows: DataFrame, id_column: str, text_column: str):
        self._id = temp_column_name()
        self._result = temp_column_name()
        doc_id = col(id_column).cast("bigint")
        text = col(text_column)
        self._rows = rows.withColumn(self._id, doc_id)
        id_counts_df = self._rows.where(doc_id.isNotNull()).groupBy(self._id).count()
        duplicate_ids = Stored(id_counts_df.where("count > 1").select(self._id))
        self._distinct = self._rows
        if duplicate_ids.count:
            self._resolve(duplicate_ids.side, text)
        self.texts = self._distinct.select(
            col(self._id).alias("doc_id"), text.alias("text")
        )
        self.texts = self.texts.where(col("doc_id").isNotNull())

    def _resolve(self, duplicate_ids_df: DataFrame, text: Column) -> None:
        """Null the id of rows whose text is not the maximum for that id, and deduplicate the rest."""
        canonical_column = temp_column_name()
        duplicates_by_id = self._rows.join(
            duplicate_ids_df, self._id, "left_semi"
        ).groupBy(self._id)
        canonical_digests = Stored(
            duplicates_by_id.agg(
                struct(md5(F.max(text)).alias("digest")).alias(canonical_column)
            )
        )
        is_canonical = col(canonical_column).isNull() | md5(text).eqNullSafe(
            col(canonical_column)["digest"]
        )
        joined_df = skew_join(self._rows, canonical_digests.side, self._id)
        joined_df = joined_df.withColumn(self._id, when(is_canonical, col(self._id)))
        has_duplicate_id = col(canonical_column).isNotNull() & col(self._id).isNotNull()
        deduplicated_df = joined_df.where(has_duplicate_id).dropDuplicates([self._id])
        self._rows = joined_df.drop(canonical_column)
        self._distinct = (
            joined_df.where(~has_duplicate_id)
            .unionByName(deduplicated_df)
            .drop(canonical_column)
        )

    def result(self, name: str) -> Column:
        """Return a column of the results passed to ``attach``. It is null for rows with no result."""
        return col(self._result)[name]

    def attach(
        self, results: Stored, columns: dict[str, Column], distinct: bool = False
    ) -> DataFrame:
        """Join ``results`` to the input rows and set ``columns`` from them.

        The first column of ``results`` must be a unique id. With ``distinct``, duplicate rows of a
        document are returned only once.
        """
        joined_df = results.add_to(
            self._distinct if distinct else self._rows, self._id, self._result
        )
        return joined_df.withColumns(columns).drop(self._id, self._result)


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"
