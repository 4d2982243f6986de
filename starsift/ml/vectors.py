"""Build sparse feature vectors, using Spark ML for token arrays and an Arrow UDF for text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrays_zip, arrow_udf, col, get, inline, unwrap_udt
from pyspark.sql.types import StringType

from starsift.ml.token_batches import count_per_row, flatten_tokens
from starsift.operators.constants import array_constant

# Every task holds the list of features, and a classifier holds one weight per feature and class.
MAX_FEATURES = 2**20
# Spark rejects an empty vocabulary. No token is a space, so this feature is always zero.
_PLACEHOLDER_TERM = " "


def collect_features(terms: DataFrame) -> list[Row]:
    """Collect the selected terms to the driver, raising if they exceed ``MAX_FEATURES``."""
    rows = terms.limit(MAX_FEATURES + 1).collect()
    if len(rows) > MAX_FEATURES:
        raise ValueError(
            f"a model can have at most {MAX_FEATURES} features; select fewer"
        )
    return rows


def _vectorize_texts(text_col: str, terms: list[str], idf: np.ndarray | None) -> Column:
    """Vectorize an untokenized text column with the same arithmetic as the Spark ML pipeline."""

    @arrow_udf(VectorUDT())
    def vectorize(batch: pa.Array) -> pa.Array:
        tokens, row_ids = flatten_tokens(batch)
        term_ids = (
            pc.index_in(tokens, pa.array(terms, tokens.type)).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(term_ids >= 0)
        row_ids, feature_ids, tf = count_per_row(
            row_ids[in_vocab], term_ids[in_vocab], len(terms)
        )
        if idf is None:
            values = np.ones(len(tf))
        else:
            values = tf * idf[feature_ids]
            norms = np.sqrt(np.bincount(row_ids, values * values))
            values /= np.where(norms == 0, 1, norms)[row_ids]
        offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
        fields = [
            np.zeros(len(batch), np.int8),
            np.full(len(batch), len(terms), np.int32),
            pa.ListArray.from_arrays(offsets, feature_ids.astype(np.int32)),
            pa.ListArray.from_arrays(offsets, values),
        ]
        return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)

    return vectorize(text_col)


class Vectorizer:
    """Converts documents to sparse vectors with one feature per entry in ``terms``.

    With ``idf``, features are TF-IDF weights and each vector is L2-normalized.
    Without it, features are binary indicators of term presence.
    """

    def __init__(
        self, terms: Sequence[str], idf: Sequence[float] | None = None
    ) -> None:
        self.terms = list(terms)
        self._idf = None if idf is None else np.array(idf, float)
        count_vectorizer = CountVectorizerModel.from_vocabulary(
            self.terms or [_PLACEHOLDER_TERM], "tokens", "features", binary=idf is None
        )
        stages = [count_vectorizer]
        if idf is not None:
            idf_vector = Vectors.dense(list(idf) or [0.0])
            stages = [
                count_vectorizer.setOutputCol("_counts"),
                ElementwiseProduct(
                    scalingVec=idf_vector, inputCol="_counts", outputCol="_weights"
                ),
                Normalizer(p=2.0, inputCol="_weights", outputCol="features"),
            ]
        self.pipeline = PipelineModel(stages)

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add a sparse ``features`` vector from ``tokens`` (a token array or untokenized text)."""
        if isinstance(documents.schema["tokens"].dataType, StringType):
            vector_col = _vectorize_texts(
                "tokens", self.terms or [_PLACEHOLDER_TERM], self._idf
            )
            vectors = documents.withColumn("features", vector_col)
        else:
            vectors = self.pipeline.transform(documents)
        # Replace the per-feature column metadata added by the transformers, as it slows planning.
        features = col("features").alias("features", metadata={"sparse": True})
        return vectors.select(*documents.columns, features)

    def weights(self, documents: DataFrame, *columns: str) -> DataFrame:
        """Return one row of ``columns``, ``term`` and ``weight`` per non-zero vector entry."""
        vector = unwrap_udt("features")
        entries = arrays_zip(vector["indices"], vector["values"])
        weights = (
            self.transform(documents)
            .select(*columns, inline(entries).alias("feature_no", "weight"))
            .where(col("weight") != 0)
        )
        with array_constant(
            documents.sparkSession, pa.array(self.terms, pa.string())
        ) as terms:
            term = get(terms, col("feature_no")).alias("term")
            return weights.select(*columns, term, "weight")
