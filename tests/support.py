"""Reference implementations and test helpers for verifying results independently."""

import itertools
import math
import os
from contextlib import contextmanager
from numbers import Real
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from guestkeep.statements import build_statement
from tests.samples import INPUT_TABLES


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each input table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = table.path(data_dir)
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table.name)
    return connection


def run_reference_sql(query_name, data_dir):
    """Run a reference ``.sql`` file in DuckDB and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_statement(query_name)).df()


def records(data_dir, table_name):
    with connect_duckdb(data_dir) as connection:
        relation = connection.table(table_name)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring row order and allowing a small floating-point tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, Real):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    actual, expected = sorted(map(tuple, actual), key=sort_key), sorted(
        map(tuple, expected), key=sort_key
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(values_match, a, e))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def assert_matches_sql(actual_df, query_name, data_dir):
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(build_statement(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert actual_df.dtypes == list(zip(relation.columns, expected_types))
        assert_same_rows(actual_df.collect(), relation.fetchall())


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def assert_count_near_mean(count, mean):
    """Assert that a Poisson count is within five standard deviations of its mean, plus a margin of five."""
    assert abs(count - mean) <= 5 * math.sqrt(mean) + 5


def brute_force_neighbours(ids, points, k):
    """Return (ID, rank, neighbour ID, distance) for each point's k nearest neighbours by comparing all pairs."""
    rows = []
    for query_id, point in zip(ids.tolist(), points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [
            idx for idx in np.lexsort((ids, distances))[: k + 1] if ids[idx] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[idx]), float(distances[idx]))
            for rank, idx in enumerate(nearest, start=1)
        ]
    return rows


class LogisticProblem:
    """In-memory, class-balanced logistic regression with an L2 penalty. The intercept is the last coefficient."""

    def __init__(self, features, labels):
        self.inputs = np.column_stack(
            [np.asarray(features, dtype=float), np.ones(len(labels))]
        )
        self.signs = 2 * np.asarray(labels) - 1
        self.weights = len(labels) / (2 * np.bincount(labels))[labels]
        self.penalised = np.append(np.ones(self.inputs.shape[1] - 1), 0)

    def objective(self, coefficients):
        losses = np.logaddexp(0, -self.signs * (self.inputs @ coefficients))
        return self.weights @ losses + self.penalised @ np.square(coefficients) / 2

    def minimiser(self):
        """Return the optimal coefficients, using a fixed, conservative number of IRLS iterations solved by QR."""
        coefficients = np.zeros(self.inputs.shape[1])
        for _ in range(80):
            margins = self.signs * (self.inputs @ coefficients)
            p_incorrect = np.exp(-np.logaddexp(0, margins))
            p_correct = np.exp(-np.logaddexp(0, -margins))
            gradient = self.penalised * coefficients - self.inputs.T @ (
                self.weights * self.signs * p_incorrect
            )
            weighted_inputs = (
                self.inputs * np.sqrt(self.weights * p_incorrect * p_correct)[:, None]
            )
            r_factor = np.linalg.qr(
                np.vstack([weighted_inputs, np.diag(self.penalised)]), mode="r"
            )
            step = np.linalg.solve(r_factor, np.linalg.solve(r_factor.T, gradient))
            coefficients = min(
                (coefficients - step / 2**halvings for halvings in range(12)),
                key=self.objective,
            )
        return coefficients


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(owner, method, call=1):
    """Inject a crash just before the given call (1-based) to a method and assert that it aborts the block."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        (Stopped, StreamingQueryException)
    ) as exc:
        yield
    assert exc.type is Stopped or "Stopped" in str(exc.value)


def read_saved_report(output_dir, name):
    return pd.concat(
        map(pd.read_csv, Path(output_dir, "reports", name).glob("*.csv")),
        ignore_index=True,
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_scanned(spark):
    """Yield a function that returns how many rows the block's stages read from files. Call it after the block exits."""
    sc = spark.sparkContext._jsc.sc()
    empty_list = spark._jvm.java.util.ArrayList()

    def iter_stages():
        sc.listenerBus().waitUntilEmpty()
        quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            sc.statusStore()
            .stageList(empty_list, False, False, quantiles, empty_list)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    last_stage_id, row_counts = next((s.stageId() for s in iter_stages()), -1), []
    yield lambda: sum(row_counts)
    row_counts += [
        s.inputRecords()
        for s in itertools.takewhile(
            lambda s: s.stageId() > last_stage_id, iter_stages()
        )
    ]
