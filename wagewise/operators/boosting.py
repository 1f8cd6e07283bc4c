"""Boosted regression trees with split, L1 and L2 penalties, many models at a time.

Rows are encoded once as small integers: the range of each number, the level of
each category. A tree grows level by level. In each pass over the rows, every
task sums residuals by node and input value; the sums of all tasks give the best
split of every node. They have a fixed size, however many rows there are. Models
that differ in their rows, such as those of a cross-validation, grow together in
the same passes. Rows of a block with equal encoded inputs reach the same leaves,
so a pass goes over these distinct inputs with the sums of their rows. A pass that
sums by two inputs at once gives two levels: the splits of its nodes, and of their children.

For n rows with the residual sum R, a node's score is max(|R| - alpha, 0)^2 / (n + lambda)
and a leaf's value is sign(R) * max(|R| - alpha, 0) / (n + lambda), times the step
size. Two sibling leaves stay only if their scores exceed their parent's by gamma.
"""

from __future__ import annotations

import io
import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewise.operators.encoding import category_levels, top_categories
from wagewise.session import shared_dir
from wagewise.settings import SALARY_SPEC, BoostingParams, FeatureSpec, PayrollSettings

_DEFAULT = PayrollSettings()
# Passes after which the rows' state is stored and their lineage cut.
CHECKPOINT_TREES = 25
# Rows that a task holds as one block.
BLOCK_ROWS = 250_000
# The most numbers that a task returns to give two levels in one pass.
PAIR_SUMS = 150_000
# Trees after which the rows' state is brought up to date; until then each pass over them applies the latest trees.
STATE_TREES = 5


@dataclass(frozen=True)
class Encoding:
    """How inputs become small integers.

    A number becomes how many of its ``cuts`` lie below it; a category its place
    among ``levels``, from 1, and 0 where it is any other. With ``dummies`` only the
    levels named are inputs of a tree, not the 0 of all others.
    """

    cuts: dict[str, list[float]]
    levels: dict[str, list[str]]
    dummies: bool = False

    @property
    def sizes(self) -> list[int]:
        return [len(v) + 1 for v in (*self.cuts.values(), *self.levels.values())]

    def slot_name(self, feature: int, code: int, other: str = "OTHER") -> tuple[str, str]:
        """The name of an encoded input, and the column it comes from."""
        names = [*self.cuts, *self.levels]
        column = names[feature]
        if feature < len(self.cuts):
            return column, column
        return f"{column}_{self.levels[column][code - 1] if code else other}", column


def number_cuts(rows: DataFrame, columns: tuple[str, ...], max_bins: int = 32) -> dict[str, list[float]]:
    """Where each number's ranges of about equal size meet."""
    quantiles = rows.select(*(F.col(c).cast("double") for c in columns)).approxQuantile(
        list(columns), [i / max_bins for i in range(1, max_bins)], 0.002)
    return {c: sorted(set(q)) for c, q in zip(columns, quantiles, strict=True)}


def fit_encoding(
    rows: DataFrame, spec: FeatureSpec = SALARY_SPEC, max_bins: int = 32, settings: PayrollSettings = _DEFAULT,
) -> Encoding:
    """Ranges and levels from ``rows`` alone; of the collapsed columns, only the most frequent levels."""
    limits = {"agency_name": settings.top_agencies, "title_description": settings.top_titles}
    collapsed = {c: limits[c] for c in spec.collapsed if c in spec.categorical}
    levels: dict[str, list[str]] = {c: [] for c in spec.categorical}
    if collapsed:
        for r in top_categories(rows, collapsed, settings).collect():
            if r["value"] != settings.other_label:
                levels[r["column_name"]].append(r["value"])
    levels |= category_levels(rows, tuple(c for c in spec.categorical if c not in collapsed))
    return Encoding(number_cuts(rows, spec.numeric, max_bins), {c: sorted(v) for c, v in levels.items()})


def widest(encodings: list[Encoding]) -> list[Encoding]:
    """The encodings with equal sizes: the shorter ones get ranges and levels that no row can have."""
    sizes = np.max([e.sizes for e in encodings], axis=0).tolist()
    padded = []
    for e in encodings:
        cuts = {c: v + [float("inf")] * (n - 1 - len(v)) for (c, v), n in zip(e.cuts.items(), sizes, strict=False)}
        levels = {c: v + [f"\0{i}" for i in range(n - 1 - len(v))]
                  for (c, v), n in zip(e.levels.items(), sizes[len(cuts):], strict=True)}
        padded.append(Encoding(cuts, levels))
    return padded


def input_codes(batch: pa.RecordBatch, encoding: Encoding, first: int = 0) -> np.ndarray:
    """The encoded inputs, a row per input; the batch has them from column ``first`` on."""
    codes = np.zeros((len(encoding.sizes), batch.num_rows), np.uint16)
    for i, cuts in enumerate(encoding.cuts.values()):
        codes[i] = np.searchsorted(cuts, batch.column(first + i).to_numpy(zero_copy_only=False).astype(float), "left")
    for i, levels in enumerate(encoding.levels.values(), len(encoding.cuts)):
        found = pa.compute.index_in(batch.column(first + i), value_set=pa.array(levels, pa.string()))
        codes[i] = np.nan_to_num(found.to_numpy(zero_copy_only=False), nan=-1).astype(np.int64) + 1
    return codes


def placed(rows: DataFrame, encoding: Encoding, rows_per_partition: int = 250_000) -> DataFrame:
    """Rows with equal encoded inputs side by side, in partitions that depend on the rows alone."""
    n = rows.count()
    inputs = [F.when(F.col(c).cast("string").isin(levels), F.col(c)) for c, levels in encoding.levels.items()]
    if encoding.cuts:
        finest, cuts = max(encoding.cuts.items(), key=lambda item: len(item[1]))
        number = F.col(finest).cast("double")
        inputs.append(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < number)))
    # A pass over few rows takes longer the more tasks it has.
    return rows.repartition(1 + n // rows_per_partition, *inputs).sortWithinPartitions("record_id")


def input_columns(encoding: Encoding) -> list:
    """What ``input_codes`` encodes, in its order."""
    return [*(F.col(c).cast("double") for c in encoding.cuts), *(F.col(c).cast("string") for c in encoding.levels)]


def encoded(rows: DataFrame, encoding: Encoding, label: str = "base_salary", key: str = "record_id") -> DataFrame:
    """Blocks of encoded rows. ``rows`` may name the ``model`` each belongs to, and whether to ``fit`` it or only score."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance, model, fit, label = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            packed = io.BytesIO()
            np.savez(packed, chance=chance.view(np.uint64), model=model, fit=fit.astype(bool), label=label, codes=input_codes(batch, encoding, 4))
            yield pa.RecordBatch.from_arrays([pa.array([packed.getvalue()], pa.binary())], ["block"])

    model = F.col("model").cast("int") if "model" in rows.columns else F.lit(0)
    fit = F.col("fit") if "fit" in rows.columns else F.lit(True)
    source = rows.select(F.xxhash64(key), model, fit, F.col(label).cast("double"), *input_columns(encoding))
    return source.toDF(*map(str, range(len(source.columns)))).mapInArrow(work, "block binary")


@dataclass
class Trees:
    """Trees of several models as arrays over (tree, model, node); node i's children are 2 i + 1 and 2 i + 2.

    ``feature`` is -1 at leaves. Rows go left if their code is at most ``code``
    (numbers) or equals it (categories).
    """

    encoding: Encoding
    start: np.ndarray
    feature: list[np.ndarray] = field(default_factory=list)
    code: list[np.ndarray] = field(default_factory=list)
    value: list[np.ndarray] = field(default_factory=list)
    count: list[np.ndarray] = field(default_factory=list)
    residual_sum: list[np.ndarray] = field(default_factory=list)
    gain: list[np.ndarray] = field(default_factory=list)

    def predict(self, codes: np.ndarray, model: np.ndarray) -> np.ndarray:
        total = self.start[model].astype(float)
        for feature, code, value in zip(self.feature, self.code, self.value, strict=True):
            total += value[model, _node(codes, model, feature, code, len(self.encoding.cuts))]
        return total


def _node(codes: np.ndarray, model: np.ndarray, feature: np.ndarray, code: np.ndarray, n_numeric: int) -> np.ndarray:
    """The node each row reaches in a tree of its model; ``codes`` are unsigned.

    A row goes left if its code is within ``span`` above ``low``: smaller codes wrap around to large ones.
    Leaves lead to themselves.
    """
    nodes, here = feature.shape[1], np.arange(feature.size)
    split, edge = feature.reshape(-1), code.reshape(-1)
    leaf = split < 0
    low = np.where(leaf | (split < n_numeric), 0, edge).astype(codes.dtype)
    span = np.where(leaf, np.iinfo(codes.dtype).max, edge - low).astype(codes.dtype)
    left = np.where(leaf, here, here + here % nodes + 1)
    first = np.where(leaf, 0, split) * codes.shape[1]
    values, rows = codes.reshape(-1), np.arange(codes.shape[1])
    base = at = model.astype(np.int64) * nodes
    deepest = int((here % nodes)[~leaf].max(initial=-1))
    for _ in range((deepest + 1).bit_length()):
        own = values.take(first.take(at) + rows)
        at = left.take(at) + (own - low.take(at) > span.take(at))
    return at - base


def _shrunk(sums: np.ndarray, alpha: float) -> np.ndarray:
    return np.maximum(np.abs(sums) - alpha, 0)


def _score(n: np.ndarray, sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return _shrunk(sums, params.l1) ** 2 / np.maximum(n + params.l2, 1e-12)


class _Grower:
    """One tree per model, from sums by node and input value."""

    def __init__(self, encoding: Encoding, n_models: int, params: BoostingParams, rng: np.random.Generator) -> None:
        self.params, self.sizes = params, np.array(encoding.sizes)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.n_numeric = len(encoding.cuts)
        shape = (n_models, 2 ** (params.max_depth + 1) - 1)
        self.feature, self.code = np.full(shape, -1, np.int64), np.zeros(shape, np.int64)
        self.count, self.sums, self.gain = (np.zeros(shape) for _ in range(3))
        # Each number, and each level of a category, is an input that a tree may lack.
        drawn = rng.random((n_models, self.sizes.sum())) < params.column_sample
        for i in range(self.n_numeric):
            part = slice(self.offsets[i], self.offsets[i] + self.sizes[i])
            drawn[:, part] = drawn[:, part][:, :1]
            drawn[:, part.stop - 1] = False  # nothing lies above the last range
        if encoding.dummies:
            drawn[:, self.offsets[self.n_numeric:]] = False
        self.allowed = drawn

    def split(self, level: int, totals: np.ndarray) -> bool:
        """Split the nodes of a level; ``totals`` has (count, residual sum) by model, node and input value."""
        first, n = 2**level - 1, 2**level
        whole = totals[..., : self.sizes[0]].sum(-1)
        if not level:
            self.count[:, 0], self.sums[:, 0] = whole[0, :, 0], whole[1, :, 0]
        left = totals.copy()
        for i in range(self.n_numeric):
            part = slice(self.offsets[i], self.offsets[i] + self.sizes[i])
            left[..., part] = np.cumsum(left[..., part], -1)
        right = whole[..., None] - left
        gain = _score(*left, self.params) + _score(*right, self.params) - _score(*whole, self.params)[..., None]
        fits = (np.minimum(left[0], right[0]) >= self.params.min_rows) & self.allowed[:, None, :]
        gain = np.where(fits, gain, 0)
        slot = gain.argmax(-1)
        best = np.take_along_axis(gain, slot[..., None], -1)[..., 0]
        model, node = np.nonzero(best > 1e-9 * (1 + _score(*whole, self.params)))
        slot, at = slot[model, node], first + node
        feature = np.searchsorted(self.offsets, slot, "right") - 1
        self.feature[model, at], self.code[model, at] = feature, slot - self.offsets[feature]
        self.gain[model, at] = best[model, node]
        for child, side in ((2 * at + 1, left), (2 * at + 2, right)):
            self.count[model, child], self.sums[model, child] = side[:, model, node, slot]
        return len(model) > 0

    def tables(self, pairs: bool) -> tuple[list[tuple[int, int, int]], int]:
        """What a pass sums by, as (input, input, place), and how many sums that gives for a node.

        Each input that the trees use counts alone, and with ``pairs`` also with every other one.
        """
        used = [i for i, offset in enumerate(self.offsets) if not i or self.allowed[:, offset : offset + self.sizes[i]].any()]
        found, width = [(i, i, int(self.offsets[i])) for i in used], int(self.sizes.sum())
        for i, j in itertools.combinations(used if pairs else [], 2):
            found.append((i, j, width))
            width += int(self.sizes[i] * self.sizes[j])
        return found, width

    def children(self, level: int, sums: np.ndarray, tables: list[tuple[int, int, int]]) -> np.ndarray:
        """The next level's totals, from the sums by pairs of inputs over the nodes that ``split`` has split."""
        first, n = 2**level - 1, 2**level
        totals = np.zeros((*sums.shape[:2], 2 * n, self.sizes.sum()))
        places = {(i, j): place for i, j, place in tables}
        for model, node in zip(*np.nonzero(self.feature[:, first : first + n] >= 0), strict=True):
            by, edge = self.feature[model, first + node], self.code[model, first + node]
            values = np.arange(self.sizes[by])
            left = values <= edge if by < self.n_numeric else values == edge
            own = sums[:, model, node]
            for i, (offset, size) in enumerate(zip(self.offsets, self.sizes, strict=True)):
                pair = (min(by, i), max(by, i))
                if pair not in places:
                    continue
                part = own[:, places[pair] :]
                if i == by:
                    sides = part[:, :size] * left, part[:, :size] * ~left
                else:
                    table = part[:, : size * len(values)].reshape(2, *self.sizes[list(pair)])
                    table = table if by < i else table.swapaxes(1, 2)
                    sides = table[:, left].sum(1), table[:, ~left].sum(1)
                totals[:, model, 2 * node, offset : offset + size], totals[:, model, 2 * node + 1, offset : offset + size] = sides
        return totals

    def prune(self) -> None:
        """Join sibling leaves that gain less than gamma, from the lowest up."""
        for at in reversed(range(self.feature.shape[1] // 2)):
            weak = (self.feature[:, at] >= 0) & (self.gain[:, at] < self.params.gamma)
            self.feature[weak & (self.feature[:, 2 * at + 1] < 0) & (self.feature[:, 2 * at + 2] < 0), at] = -1

    def values(self) -> np.ndarray:
        shrunk = np.sign(self.sums) * _shrunk(self.sums, self.params.l1)
        return self.params.step_size * shrunk / np.maximum(self.count + self.params.l2, 1e-12)


def _together(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Sums by model, of two sets of rows."""
    return a | {model: a[model] + x if model in a else x for model, x in b.items()}


def _joined(parts: list[dict]) -> dict:
    """One block of several: the distinct inputs (``codes``, ``model``), and for each row which ``cell`` of them it has."""
    rows = {name: np.concatenate([p[name] for p in parts], axis=-1) for name in parts[0]}
    inputs = np.vstack([rows.pop("codes").astype(np.int32), rows.pop("model").astype(np.int32)])
    distinct, cell = np.unique(inputs, axis=1, return_inverse=True)
    return rows | {"codes": distinct[:-1].astype(np.uint16, "C"), "model": distinct[-1].copy(), "cell": cell.reshape(-1).astype(np.int32)}


def opened(rows: Iterator) -> Iterator[dict]:
    """The blocks of a partition, joined to larger ones."""
    waiting, n = [], 0
    for row in rows:
        with np.load(io.BytesIO(row["block"])) as arrays:
            waiting.append(dict(arrays))
        n += len(waiting[-1]["label"])
        if n >= BLOCK_ROWS:
            yield _joined(waiting)
            waiting, n = [], 0
    if waiting:
        yield _joined(waiting)


def boost(
    blocks: DataFrame, encoding: Encoding, n_models: int = 1, params: BoostingParams = BoostingParams(),
    checkpoint_trees: int = CHECKPOINT_TREES,
) -> tuple[Trees, np.ndarray]:
    """The fitted trees, and R-squared per model over its fitted and its other rows.

    ``blocks`` come from ``encoded``; blocks of several encodings may be put
    together if these have equal sizes. A model without rows predicts 0.
    """
    shared_dir(blocks.sparkSession)  # names the folder for checkpoints
    sizes, slots, n_numeric = encoding.sizes, sum(encoding.sizes), len(encoding.cuts)

    def summed(rdd: RDD, of: Callable, add: Callable = np.add):
        parts = rdd.map(of)
        return parts.treeReduce(add) if rdd.getNumPartitions() > 64 else parts.reduce(add)

    def label_sums(block: dict) -> np.ndarray:
        own = block["model"][block["cell"][block["fit"]]]
        return np.array([np.bincount(own, minlength=n_models), np.bincount(own, block["label"][block["fit"]], n_models)], float)

    state = blocks.rdd.mapPartitions(opened).persist(StorageLevel.MEMORY_AND_DISK)  # arrays go on to Python workers as they are
    if state.isEmpty():
        return Trees(encoding, np.zeros(n_models)), np.full((n_models, 2), np.nan)
    count, total = summed(state, label_sums)
    trees = Trees(encoding, total / np.maximum(count, 1))
    rng = np.random.default_rng(params.seed)

    start, keep = trees.start, StorageLevel.MEMORY_AND_DISK

    def begun(block: dict) -> dict:
        label = block["label"] - start[block["model"][block["cell"]]]  # keeps the squares small
        return block | {"label": label, "learned": np.zeros(len(block["model"]))}

    def learned(block: dict, latest: tuple) -> dict:
        """The block with what the latest trees add to its predictions."""
        total = block["learned"]
        for feature, code, value in latest:
            total = total + value[block["model"], _node(block["codes"], block["model"], feature, code, n_numeric)]
        return block | {"learned": total}

    old, state, latest = state, state.map(begun).persist(keep), []
    for number in range(params.trees):
        grower = _Grower(encoding, n_models, params, rng)
        salt = np.uint64(rng.integers(1 << 62) * 2 + 1)
        limit = np.uint64(min(int(params.row_sample * 2**32), 2**32 - 1))

        def drawn(block: dict, salt=salt, limit=limit, latest=tuple(latest)) -> dict:
            """The inputs of the rows that this tree fits, with the number and the residual sum of these rows."""
            mixed = (block["chance"] ^ (block["chance"] >> np.uint64(31))) * salt
            used = np.flatnonzero(block["fit"] & ((mixed >> np.uint64(32)) <= limit))
            cell, cells = block["cell"][used], len(block["model"])
            count = np.bincount(cell, minlength=cells)
            residual = np.bincount(cell, block["label"][used] - learned(block, latest)["learned"][cell], cells)
            on = np.flatnonzero(count)
            return {"codes": block["codes"][:, on], "model": block["model"][on], "count": count[on], "residual": residual[on]}

        sample = state.map(drawn).persist(keep)
        level = 0
        while level < params.max_depth:
            feature, code, first = grower.feature, grower.code, 2**level - 1
            tables, width = grower.tables(pairs=level + 1 < params.max_depth)
            if 2 * n_models * (first + 1) * width > PAIR_SUMS:
                tables, width = grower.tables(pairs=False)

            def sums(block: dict, feature=feature, code=code, first=first, tables=tables, width=width) -> dict[int, np.ndarray]:
                n, codes, model = first + 1, block["codes"], block["model"]
                at = _node(codes, model, feature, code, n_numeric) - first
                on = np.flatnonzero(at >= 0)
                own, which = np.unique(model[on], return_inverse=True)
                place, codes = which * n + at[on], codes[:, on].astype(np.int64, "C")
                result = np.zeros((2, len(own) * n, width))
                weights = block["count"][on].astype(float), block["residual"][on]
                for i, j, start in tables:
                    values = sizes[i] if i == j else sizes[i] * sizes[j]
                    where = place * values + (codes[i] if i == j else codes[i] * sizes[j] + codes[j])
                    for total, weight in zip(result, weights, strict=True):
                        total[:, start : start + values] = np.bincount(where, weight, len(total) * values).reshape(-1, values)
                return dict(zip(own.tolist(), result.reshape(2, len(own), n, -1).swapaxes(0, 1), strict=True))

            totals = np.zeros((2, n_models, first + 1, width))
            for model, sums_of_model in summed(sample, sums, _together).items():
                totals[:, model] = sums_of_model
            if not grower.split(level, totals[..., :slots]):
                break
            level += 1
            if width > slots:
                if not grower.split(level, grower.children(level - 1, totals, tables)):
                    break
                level += 1
        if old is not None:
            old.unpersist()
            old = None
        sample.unpersist()
        grower.prune()
        value = grower.values()
        for name, array in (("feature", grower.feature), ("code", grower.code), ("value", value), ("count", grower.count),
                            ("residual_sum", grower.sums), ("gain", grower.gain)):
            getattr(trees, name).append(array)

        latest.append((grower.feature, grower.code, value))
        stored = number % checkpoint_trees == checkpoint_trees - 1
        if stored or len(latest) == STATE_TREES or number == params.trees - 1:
            old, state, latest = state, state.map(partial(learned, latest=tuple(latest))).persist(keep), []
        if stored:
            state.checkpoint()

    def fit_sums(block: dict) -> np.ndarray:
        group = 2 * block["model"][block["cell"]].astype(np.int64) + ~block["fit"]
        label, left = block["label"], block["label"] - block["learned"][block["cell"]]
        return np.array([np.bincount(group, w, 2 * n_models) for w in (np.ones(len(group)), label, label**2, left**2)])

    n, labels, squares, errors = summed(state, fit_sums).reshape(4, n_models, 2)
    if old is not None:
        old.unpersist()
    state.unpersist()
    with np.errstate(divide="ignore", invalid="ignore"):
        return trees, 1 - errors / (squares - labels**2 / n)


def predicted(rows: DataFrame, trees: Trees, model: int = 0, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """``keep`` with ``predicted`` for every row, without a shuffle."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = input_codes(batch, shared.value.encoding, len(keep))
            found = shared.value.predict(codes, np.full(batch.num_rows, model))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(found)], [*keep, "predicted"])

    source = rows.select(*keep, *(c.alias(f"_{i}") for i, c in enumerate(input_columns(trees.encoding))))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*keep).schema)
    return source.mapInArrow(work, f"{types}, predicted double")


def leaves(trees: Trees, model: int = 0) -> list[tuple[int, int, int, float, float]]:
    """(tree, leaf, n, residual_sum, value) of every leaf."""
    found = []
    for number, feature in enumerate(trees.feature):
        todo = [0]
        while todo:
            at = todo.pop()
            if feature[model, at] >= 0:
                todo += [2 * at + 2, 2 * at + 1]
            else:
                found.append((number, at, int(trees.count[number][model, at]), float(trees.residual_sum[number][model, at]),
                              float(trees.value[number][model, at])))
    return found


def importances(trees: Trees, model: int = 0) -> list[tuple[str, str, float]]:
    """(feature, source_column, share of all gain) of every input that some tree uses."""
    gains: dict[tuple[str, str], float] = {}
    for feature, code, gain in zip(trees.feature, trees.code, trees.gain, strict=True):
        for at in np.flatnonzero(feature[model] >= 0):
            slot = trees.encoding.slot_name(int(feature[model, at]), int(code[model, at]))
            gains[slot] = gains.get(slot, 0.0) + float(gain[model, at])
    total = sum(gains.values())
    return [(*slot, gain / total) for slot, gain in sorted(gains.items())]


_NODE_FIELDS = ("feature", "code", "value", "count", "residual_sum", "gain")


def save_trees(spark: SparkSession, trees: Trees, path: str, model: int = 0) -> None:
    """Store one model with its encoding under the new folder ``path``."""
    rows = []
    for number in range(len(trees.feature)):
        fields = [getattr(trees, name)[number][model].tolist() for name in _NODE_FIELDS]
        rows += [(number, at, *values) for at, values in enumerate(zip(*fields, strict=True)) if values[3] > 0]
    schema = "tree int, node int, feature int, code int, value double, count double, residual_sum double, gain double"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/trees")
    about = json.dumps({"start": float(trees.start[model]), "depth": (trees.feature[0].shape[1] + 1).bit_length() - 2 if trees.feature else 0,
                        "n_trees": len(trees.feature), "cuts": trees.encoding.cuts, "levels": trees.encoding.levels, "dummies": trees.encoding.dummies})
    # Written last: a folder without it holds an unfinished save.
    spark.createDataFrame([(about,)], "about string").coalesce(1).write.parquet(f"{path}/encoding")


def load_trees(spark: SparkSession, path: str) -> Trees:
    """A model stored by ``save_trees``."""
    about = json.loads(spark.read.parquet(f"{path}/encoding").first()["about"])
    trees = Trees(Encoding(about["cuts"], about["levels"], about.get("dummies", False)), np.array([about["start"]]))
    nodes = spark.read.parquet(f"{path}/trees").toPandas()
    shape = (about["n_trees"], 1, 2 ** (about["depth"] + 1) - 1)
    for name in _NODE_FIELDS:
        array = np.full(shape, -1) if name == "feature" else np.zeros(shape, np.int64 if name == "code" else float)
        array[nodes["tree"], 0, nodes["node"]] = nodes[name]
        getattr(trees, name).extend(array)
    return trees
