"""Passage retrieval for the question-answering jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from passagemill.defaults import DIMENSION, TOP_K
from passagemill.jobs.indexes import index_cells, require_index_in_sync
from passagemill.models.encoders import Encoder
from passagemill.operators.cells import DEFAULT_RECALL, ann_join
from passagemill.operators.embedding import embed_questions
from passagemill.operators.hits import drop_empty_hits, with_passages
from passagemill.operators.neighbours import nearest
from passagemill.operators.points import flatten_points
from passagemill.plans.skew import fetch
from passagemill.sources.cell_index import CellIndex
from passagemill.sources.collection import Collection


@dataclass(frozen=True)
class Retriever:
    """Top-k vector search over a collection or a DataFrame of points.

    With an ``encoder``, which must match the collection's, questions are embedded from their text;
    otherwise they need a ``query_vector``. Search is exact unless an ``index`` is given, in which
    case it is approximate, targets the given ``recall``, and raises if the index is stale.
    """

    collection: Collection | DataFrame
    encoder: Encoder | None = None
    k: int = TOP_K
    index: CellIndex | None = None
    recall: float = DEFAULT_RECALL

    def __post_init__(self) -> None:
        if self.encoder and isinstance(self.collection, Collection):
            self.collection.require_space(self.encoder.dim, self.encoder.name)

    def retrieve(
        self,
        questions: DataFrame,
        key: str = "question_id",
        fields: Sequence[str] = (),
        ties: Sequence[str] = ("point_id",),
    ) -> DataFrame:
        """Add a ``passages`` column of each question's nearest points, highest score first.

        Hits without text are dropped. Each passage includes the given payload ``fields``, or all
        of them by default. ``ties`` lists the tie-breaker columns for exact search.
        """
        if self.encoder is None and "query_vector" not in questions.columns:
            raise ValueError("Questions without a query_vector need an encoder")
        queries = (
            embed_questions(questions, self.encoder) if self.encoder else questions
        )
        points, dim = self._points_and_dimension()
        points = flatten_points(points, *fields)
        if self.index is None:
            hits = nearest(
                queries, points, self.k, query_key=[key], point_key=ties, dim=dim
            )
        else:
            is_collection = isinstance(self.collection, Collection)
            if not (is_collection and self.index.known_to_match(self.collection)):
                require_index_in_sync(self.index, points)
            entries = self.index.entries()
            cells = index_cells(self.index)
            ann_hits = ann_join(queries, entries, cells, key, self.k, self.recall)
            hits = fetch(ann_hits, points.drop("vector"), "point_id")
        return with_passages(questions.drop("query_vector"), drop_empty_hits(hits), key)

    def _points_and_dimension(self) -> tuple[DataFrame, int]:
        if isinstance(self.collection, Collection):
            return self.collection.points(), self.collection.settings.dim
        return self.collection, self.encoder.dim if self.encoder else DIMENSION
