"""Boosted trees and forests as stages of an MLlib pipeline, saved and loaded with it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.operators import boosting, forest

# Distinct inputs whose probability a task remembers.
REMEMBERED = 2**20


class BoostedTreesModel(Model, MLWritable, MLReadable):
    """Adds the column ``predicted`` to rows that have the inputs of the trees' encoding."""

    def __init__(self, trees: boosting.Trees | None = None) -> None:
        super().__init__()
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast(self.trees)

        def predict(*inputs: pa.Array) -> pa.Array:
            trees = shared.value
            batch = pa.RecordBatch.from_arrays(list(inputs), [str(i) for i in range(len(inputs))])
            codes = boosting.input_codes(batch, trees.encoding)
            return pa.array(trees.predict(codes, np.zeros(batch.num_rows, np.int64)))

        inputs: list[Column] = boosting.input_columns(self.trees.encoding)
        return dataset.withColumn("predicted", F.arrow_udf(predict, "double")(*inputs))

    @property
    def featureImportances(self) -> DenseVector:
        """The share of all gain of every slot: the numbers, then each category's levels."""
        shares = {slot: share for slot, _, share in boosting.importances(self.trees)}
        encoding = self.trees.encoding
        slots = [*encoding.cuts, *(f"{c}_{level}" for c, levels in encoding.levels.items() for level in levels)]
        return DenseVector([shares.get(slot, 0.0) for slot in slots])

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: BoostedTreesModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        boosting.save_trees(self.sparkSession, self.model.trees, f"{path}/data")


class _Reader(MLReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = BoostedTreesModel(boosting.load_trees(self.sparkSession, f"{path}/data"))
        model._resetUid(DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"])
        return model


class ForestModel(Model, MLWritable, MLReadable):
    """Adds the vector ``probability`` of both classes to rows that have the inputs of the forest's encoding."""

    def __init__(self, trees: forest.Forest | None = None) -> None:
        super().__init__()
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast(self.trees)

        def probability(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            trees = shared.value
            # Rows with equal inputs go through the trees once, unless others took their place in between.
            known, values = np.full(REMEMBERED, -1), np.zeros(REMEMBERED)
            for columns in batches:
                batch = pa.RecordBatch.from_arrays(list(columns), [str(i) for i in range(len(columns))])
                codes = boosting.input_codes(batch, trees.encoding)
                inputs = np.ravel_multi_index(codes.astype(np.int64), trees.encoding.sizes)
                place = inputs % REMEMBERED
                found = values[place]
                missing = np.flatnonzero(known[place] != inputs)
                if len(missing):
                    _, first, which = np.unique(inputs[missing], return_index=True, return_inverse=True)
                    new = trees.probability(np.ascontiguousarray(codes[:, missing[first]]))
                    found[missing] = new[which]
                    at, own = np.unique(place[missing[first]], return_index=True)
                    known[at], values[at] = inputs[missing[first[own]]], new[own]
                yield pa.array(found)

        inputs: list[Column] = boosting.input_columns(self.trees.encoding)
        own = F.arrow_udf(probability, "double")(*inputs)
        return dataset.withColumn("probability", own).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("probability"), F.col("probability"))))

    @property
    def featureImportances(self) -> DenseVector:
        """Every slot's share of the gain, averaged over the trees."""
        return DenseVector(self.trees.importance)

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        forest.save_forest(self.sparkSession, self.model.trees, f"{path}/data")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        model = ForestModel(forest.load_forest(self.sparkSession, f"{path}/data"))
        model._resetUid(DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"])
        return model
