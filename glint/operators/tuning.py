"""Parameter searches over linear classifiers: grid, random and successive halving, on a sample of stated size.

A search asks for candidates to be scored over five folds of the first rows of the sample. Spark deals out the folds:
one task fits the features and a block of alike candidates together on the other folds, and scores its own.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.operators import linear
from glint.operators.review_features import MODEL_SCHEMA, ReviewFeatures
from glint.operators.sampling import draw_without_replacement
from glint.operators.search import halving_schedule

# The solver's relative tolerance while candidates are compared, and for the models that are kept.
FOLD_TOLERANCE, FINAL_TOLERANCE = 1e-3, 1e-6


@dataclass(frozen=True)
class Candidate:
    model: str
    params: tuple[tuple[str, float | str | bool], ...]

    @property
    def block(self) -> tuple:
        """Candidates of one block are fitted together."""
        return (self.model, *(v for k, v in self.params if k in ("loss", "l1_ratio")))

    def text_params(self) -> dict[str, str]:
        return {k: str(v).lower() if isinstance(v, bool) else f"{v:.6g}" if isinstance(v, float) else v for k, v in self.params}


def grids() -> dict[str, list[Candidate]]:
    """The candidates of each model; C and alpha are spaced evenly on a log scale."""
    strengths = [float(c) for c in np.logspace(-3, 2, 12)]
    return {
        "linear_svc": [Candidate("linear_svc", (("C", c), ("loss", loss))) for c in strengths for loss in ("hinge", "squared_hinge")],
        "logistic_regression": [Candidate("logistic_regression", (("C", c), ("l1_ratio", r))) for c in strengths for r in (0.0, 0.25, 0.5, 0.75, 1.0)],
        "multinomial_nb": [Candidate("multinomial_nb", (("alpha", float(a)), ("fit_prior", p))) for a in np.logspace(-3, 1, 15) for p in (True, False)],
    }


def fit_block(candidates: Sequence[Candidate], rows: linear.SparseRows, labels: np.ndarray, tolerance: float) -> np.ndarray:
    """One column of weights per candidate of a block."""
    params = [dict(c.params) for c in candidates]
    if candidates[0].model == "multinomial_nb":
        return linear.fit_naive_bayes(rows, labels, np.array([p["alpha"] for p in params]), np.array([p["fit_prior"] for p in params]))
    return linear.fit_penalised(rows, labels, params[0].get("loss", "logistic"), [p["C"] for p in params],
                                [p.get("l1_ratio", 0.0) for p in params], tolerance=tolerance)


def macro_f1(labels: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Per column of predictions; a class that is neither present nor predicted counts as 0."""
    scores = []
    for label in (0, 1):
        own, found = (labels == label)[:, None], predicted == label
        total = own.sum(axis=0) + found.sum(axis=0)
        scores.append(np.where(total > 0, 2 * (own & found).sum(axis=0) / np.maximum(total, 1), 0))
    return np.mean(scores, axis=0)


@dataclass
class Tuner:
    """Scores and fits candidates on ``sample``: encoder input with ``label``, ``fold`` and ``place`` (from 0)."""

    sample: DataFrame
    numeric: Sequence[str]
    categories: Sequence[str]
    max_terms: int = 10_000
    k_best: int = 5_000

    def _fit_features(self):
        """A function that fits features to rows and returns them with the labels; it goes to the tasks."""
        settings = (self.numeric, self.categories, self.max_terms, self.k_best)

        def fit(rows: pa.Table) -> tuple[ReviewFeatures, np.ndarray]:
            labels = rows["label"].to_numpy().astype(int)
            return ReviewFeatures.fit(rows, labels, *settings), labels

        return fit

    def _dealt(self, tasks: list[tuple], schema: str) -> DataFrame:
        """The sample once per task, up to the task's number of rows."""
        table = self.sample.sparkSession.createDataFrame(tasks, schema)
        return self.sample.join(F.broadcast(table), F.col("place") < F.col("n_rows"))

    def score(self, wanted: dict[int, list[Candidate]]) -> dict[tuple[int, Candidate], dict]:
        """For each number of rows and candidate: ``folds`` (macro F1 of each), ``fit`` and ``score`` seconds."""
        blocks: list[tuple[int, list[Candidate]]] = []
        for n_rows, candidates in wanted.items():
            own: dict[tuple, list[Candidate]] = {}
            for candidate in candidates:
                own.setdefault(candidate.block, []).append(candidate)
            blocks += [(n_rows, block) for block in own.values()]
        fit_features = self._fit_features()

        def run(key, rows):
            block, fold = key[0].as_py(), key[1].as_py()
            own = np.equal(rows["fold"].to_numpy(), fold)
            train, held_out = rows.filter(pa.array(~own)), rows.filter(pa.array(own))
            candidates, start = blocks[block][1], time.perf_counter()
            features, labels = fit_features(train)
            weights = fit_block(candidates, features.encode(train), labels, FOLD_TOLERANCE)
            fitted = time.perf_counter()
            scores = macro_f1(held_out["label"].to_numpy(), features.encode(held_out).times(weights) > 0)
            n, end = len(candidates), time.perf_counter()
            return pa.table({"block": pa.array([block] * n, pa.int32()), "fold": pa.array([fold] * n, pa.int32()), "candidate": pa.array(range(n), pa.int32()),
                             "f1": scores, "fit": [(fitted - start) / n] * n, "score": [(end - fitted) / n] * n})

        tasks = [(i, f, n_rows) for i, (n_rows, _) in enumerate(blocks) for f in range(5)]
        found = (self._dealt(tasks, "block int, own_fold int, n_rows long").repartition(len(tasks), "block", "own_fold")
                 .groupBy("block", "own_fold").applyInArrow(run, "block int, fold int, candidate int, f1 double, fit double, score double"))
        out: dict[tuple[int, Candidate], dict] = {}
        for r in sorted(found.collect(), key=lambda r: r["fold"]):
            n_rows, candidates = blocks[r["block"]]
            one = out.setdefault((n_rows, candidates[r["candidate"]]), {"folds": [], "fit": 0.0, "score": 0.0})
            one["folds"].append(r["f1"])
            one["fit"] += r["fit"]
            one["score"] += r["score"]
        return out

    def refit(self, candidates: list[Candidate]) -> DataFrame:
        """Saved form of each candidate's model, fitted on the whole sample, with its place as ``candidate``."""
        fit_features = self._fit_features()

        def run(key, rows):
            features, labels = fit_features(rows)
            encoded = features.encode(rows)
            means = encoded.sums(np.ones((len(labels), 1)))[:-1, 0] / max(1, len(labels))
            model = features.table(fit_block([candidates[key[0].as_py()]], encoded, labels, FINAL_TOLERANCE)[:, 0], means)
            return model.append_column("candidate", pa.array([key[0].as_py()] * len(model), pa.int32()))

        tasks = [(i, 1 << 60) for i in range(len(candidates))]
        return self._dealt(tasks, "candidate int, n_rows long").groupBy("candidate").applyInArrow(run, MODEL_SCHEMA + ", candidate int")


@dataclass
class Search:
    """One search: the rounds it plans and the results of the candidates still in it."""

    model: str
    method: str
    alive: list[Candidate]
    rounds: list[int]  # rows of each round
    results: dict[Candidate, dict]
    n_evaluations: int = 0
    seconds: float = 0.0

    def take(self, found: dict[tuple[int, Candidate], dict], n_rows: int) -> None:
        """Note a round's results and keep the best third for the next."""
        self.n_evaluations += len(self.alive)
        for candidate in self.alive:
            self.results[candidate] = result = found[n_rows, candidate]
            self.seconds += result["fit"] + result["score"]
        self.rounds = self.rounds[1:]
        self.alive.sort(key=lambda c: -np.mean(found[n_rows, c]["folds"]))
        if self.rounds:
            self.alive = self.alive[:-(-len(self.alive) // 3)]

    @property
    def best(self) -> Candidate:
        return self.alive[0]


def plan_searches(grid: dict[str, list[Candidate]], n_rows: int, seed: int = 42) -> list[Search]:
    """All four searches of every model. The random halving starts at 20 rows, the other ends near all rows."""
    out = []
    for model, candidates in grid.items():
        shuffled = draw_without_replacement(candidates, max(1, min(len(candidates), n_rows // 20)), seed)
        # As many rounds as it takes to single out a third at a time, while the rows last.
        rounds, left, size = [], len(shuffled), 20
        while size <= n_rows and left:
            rounds.append(size)
            left, size = left // 3, size * 3
        out += [Search(model, "grid_search", list(candidates), [n_rows], {}),
                Search(model, "random_search", draw_without_replacement(candidates, 10, seed), [n_rows], {}),
                Search(model, "halving_grid_search", list(candidates), [rows for _, rows in halving_schedule(len(candidates), n_rows)], {}),
                Search(model, "halving_random_search", shuffled, rounds or [n_rows], {})]
    return out


def run_searches(tuner: Tuner, searches: list[Search]) -> None:
    """Run all searches side by side: one Spark job per round. Equal requests of several searches are scored once."""
    while any(s.rounds for s in searches):
        open_searches = [s for s in searches if s.rounds]
        wanted: dict[int, dict[Candidate, None]] = {}
        for search in open_searches:
            wanted.setdefault(search.rounds[0], {}).update(dict.fromkeys(search.alive))
        found = tuner.score({n: list(c) for n, c in wanted.items()})
        for search in open_searches:
            search.take(found, search.rounds[0])
