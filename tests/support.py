"""Assertion helpers and in-memory reference implementations of the study's definitions."""

import math
import re

import duckdb
import numpy as np
import pandas as pd

from earnscope.plans import duckdb_sql
from earnscope.study.codebook import LEVELS, PREDICTORS
from tests.made_up_tables import SCHEMAS


def run_sql(name, data_dir):
    """Run the named query's DuckDB SQL and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(duckdb_sql(name))
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats to nine significant digits."""

    def sort_key(row):
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [f"{value + 0:.6e}" for value in row if isinstance(value, float)]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or repr(a) == repr(b)
        return a == b

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(map(values_match, left, right)), (
            left,
            right,
        )


def assert_balanced(folds, strata, n_folds):
    for _, stratum in folds.groupby(strata):
        sizes = [(stratum == fold).sum() for fold in range(1, n_folds + 1)]
        assert sum(sizes) == len(stratum) and max(sizes) - min(sizes) <= 1


def table(data_dir, name="survey_train"):
    return (
        pd.read_parquet(f"{data_dir}/{name}.parquet").set_index("row_id").sort_index()
    )


def load_cleaned_rows(data_dir, name="survey_train"):
    rows = table(data_dir, name)
    return rows[np.isfinite(rows.realrinc) & rows.occ10.notna() & (rows.occ10 != 9997)]


def load_model_rows(data_dir, name="survey_train"):
    rows = load_cleaned_rows(data_dir, name).dropna(subset=list(PREDICTORS))
    return rows[rows.realrinc > 0]


def to_sorted_pandas(df):
    """Convert a Spark DataFrame to pandas, indexed and sorted by `row_id`."""
    return df.toArrow().to_pandas().set_index("row_id").sort_index(kind="stable")


def indicators(rows, column, baseline=None):
    return {
        f"{column}_{re.sub('[^a-z]+', '_', level.lower())}": rows[column] == level
        for level in LEVELS[column]
        if level != baseline
    }


def main_effects(
    rows, baselines=("Transportation", "Other", "Less Than High School", "Widowed")
):
    terms = {name: rows[name] for name in ("age", "prestg10", "childs")}
    for column, baseline in zip(
        ("occrecode", "wrkstat", "educcat", "maritalcat"), baselines
    ):
        terms |= indicators(rows, column, baseline)
    return pd.DataFrame({**terms, "female": rows.gender == "Female"}).astype(float)


def model_terms(rows):
    """Build the 53-term design matrix: main effects, age squared and interactions."""
    terms = dict(
        main_effects(rows, ("Armed Forces", "Other", "Junior College", "Separated"))
    )
    age = terms["age"]
    prestige = terms["prestg10"]
    childs = terms["childs"]
    terms |= {
        "age_sqr": age**2,
        "inter_age_prestg": age * prestige,
        "inter_age_childs": age * childs,
        "inter_prestg_childs": prestige * childs,
    }
    for name, flag in indicators(rows, "occrecode", "Armed Forces").items():
        terms[f"{name}_x_prestg31until50"] = flag & prestige.between(31, 50)
        terms[f"{name}_x_prestggreater51"] = flag & (prestige > 50)
    return pd.DataFrame(terms).astype(float)


class ReferenceRegression:
    """In-memory OLS via QR, dropping columns that are linearly dependent on earlier ones."""

    def __init__(self, terms, outcome):
        x = terms.assign(intercept=1.0)
        y = np.asarray(outcome, float)
        selected = ["intercept"]
        for name in terms:
            q = np.linalg.qr(x[selected])[0]
            column = x[name].to_numpy()
            if np.linalg.norm(column - q @ (q.T @ column)) > 1e-7 * np.linalg.norm(
                column
            ):
                selected.append(name)
        q, r = np.linalg.qr(x[selected])
        self.coefficients = pd.Series(np.linalg.solve(r, q.T @ y), selected)
        self.residuals = y - q @ (q.T @ y)
        self.rss = self.residuals @ self.residuals
        self.df = len(y) - len(selected)
        self.sigma = math.sqrt(self.rss / self.df) if self.df else math.nan
        self.errors = pd.Series(
            self.sigma * np.linalg.norm(np.linalg.inv(r), axis=1), selected
        )

    def predict(self, terms):
        return terms.assign(intercept=1.0)[self.coefficients.index] @ self.coefficients


# Model name -> (design matrix builder, target transform, inverse transform).
LEAST_SQUARES_MODELS = {
    "ols": (model_terms, np.positive, np.positive),
    "ols_main": (main_effects, np.positive, np.positive),
    "ols_log": (model_terms, np.log, np.exp),
}


def predicted_income(model, train, test):
    build_terms, transform, inverse = LEAST_SQUARES_MODELS[model]
    return inverse(
        ReferenceRegression(build_terms(train), transform(train.realrinc)).predict(
            build_terms(test)
        )
    )


def quartile_strata(incomes):
    return 1 + sum(incomes > edge for edge in np.quantile(incomes, [0.25, 0.5, 0.75]))


def rmse(prediction, actual):
    return math.sqrt(np.mean((prediction - actual) ** 2))


def spearman(x, y):
    return x.rank().corr(y.rank())
