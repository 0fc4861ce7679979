"""Least-squares models specified by R-style formulas, such as ``pay ~ . - region + gender * age``.

Spark's ``RFormula`` is used only for parsing. Its encoding keeps every level in an interaction, so
those coefficients could not be interpreted as differences from a reference level. Categorical
columns are dummy-coded here instead, with the first level in code point order as the reference.
"""

import itertools
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, RFormula, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnscope.functions.terms import level_code, literal, product, quoted
from earnscope.models.inference import COEFFICIENT_COLUMNS, coefficient_rows
from earnscope.models.linear import (
    Formula,
    LeastSquaresFit,
    LinearModel,
    fit_least_squares,
    linear_prediction_sql,
)
from earnscope.models.stages import JsonPersistableStage, param
from earnscope.operators.clean import numeric_columns, require_columns, with_sql_columns
from earnscope.operators.design import Design, Factor
from earnscope.operators.moments import table_moments
from earnscope.runtime import parallel_map, create_local_df

# Bounds memory use: each task holds a square matrix with one row and column per term.
MAX_TERMS = 2_000

# Matches a column name in a formula.
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][\w.]*")


class FormulaError(ValueError):
    """Raised when a formula is malformed or specifies a model that cannot be fitted."""


@dataclass(frozen=True)
class Effect:
    """A main effect or interaction: indicators for level combinations, times any numeric fields."""

    cells: Factor
    scale: str

    @classmethod
    def of(cls, fields: Sequence[str], levels: Mapping[str, Sequence[str]]) -> "Effect":
        """Build an effect, varying the first field fastest. Fields with no levels are numeric."""
        names, code, stride = [], "1", 1
        for field in fields:
            if field in levels:
                dummy_levels = levels[field][1:]
                field_code = level_code(f"string({quoted(field)})", dummy_levels)
                code += f" + {stride} * (nullif({field_code}, 0) - 1)"
                names.append([f"{field}={level}" for level in dummy_levels])
                stride *= len(dummy_levels)
            else:
                names.append([field])
        terms = tuple(
            ":".join(reversed(combo)) for combo in itertools.product(*reversed(names))
        )
        numeric_cols = [quoted(field) for field in fields if field not in levels]
        cells = Factor(":".join(fields), f"coalesce({code}, 0)", terms)
        return cls(cells, product("1", *numeric_cols))

    @property
    def terms(self) -> tuple[str, ...]:
        return self.cells.terms

    @property
    def sources(self) -> tuple[str, ...]:
        return self.cells.sql, self.scale

    def matrix(self, values: Sequence[np.ndarray]) -> np.ndarray:
        return self.cells.matrix(values) * values[1][:, None]

    def effect_sql(self, weights: list[list[float]], choice: str) -> str:
        """Return SQL for the weight of the row's level combination times its numeric fields."""
        return f"{self.cells.effect_sql(weights, choice)} * {self.scale}"


class FormulaRegression(JsonPersistableStage, Estimator):
    """Fit ``formula`` by least squares, with one scan to collect levels and one to fit.

    ``+`` adds a term, ``-`` removes one, ``a:b`` is an interaction, ``a*b`` is both main effects
    plus their interaction, and ``.`` is all other columns. Main effects come before interactions,
    and repeated terms are deduplicated. Non-numeric columns are treated as categorical. Rows with a
    null or non-finite value in any of the formula's columns are dropped.
    """

    formula = param("formula", "the outcome, a tilde and the terms")

    def _fit(self, dataset: DataFrame) -> "FormulaRegressionModel":
        formula = self.getOrDefault("formula")
        outcome, effects = _resolve_formula(formula, dataset)
        fields = _fields(effects)
        numeric_cols = numeric_columns(dataset)
        if outcome not in numeric_cols or outcome in fields:
            raise FormulaError(
                f"{formula!r} needs a numeric outcome that is not among its terms."
            )
        categorical_cols = [field for field in fields if field not in numeric_cols]
        complete_df = dataset.filter(
            _complete_cases_filter([outcome, *fields], categorical_cols)
        )
        levels = _collect_levels(complete_df, categorical_cols)
        dummy_counts = {
            field: max(len(levels[field]) - 1, 0) for field in categorical_cols
        }
        if (
            sum(
                math.prod(dummy_counts.get(field, 1) for field in effect)
                for effect in effects
            )
            > MAX_TERMS
        ):
            raise FormulaError(f"{formula!r} expands to more than {MAX_TERMS} terms.")

        model = FormulaRegressionModel(effects=effects, levels=levels)
        design = model.design()
        moments = table_moments(complete_df, Design.of(design, outcome))
        model.summary = fit = fit_least_squares(moments, Formula(outcome, design.terms))
        intercept = fit.model.intercept if fit.n else None
        return model.setParams(intercept=intercept, coefficients=fit.model.coefficients)


class FormulaRegressionModel(JsonPersistableStage, Model):
    """Add a ``prediction`` column. Levels unseen in training are treated as the reference level.

    The prediction is null if any input is null or non-finite, and for all rows if there were no
    training rows. As in MLlib, ``summary`` describes the fit and is not saved with the model.
    """

    summary: LeastSquaresFit | None = None

    effects = param("effects", "the fields of each main effect and product")
    levels = param("levels", "the labels of each label field, the baseline first")
    intercept = param("intercept", "the prediction where all terms are 0")
    coefficients = param(
        "coefficients", "the weight of each term that earlier ones leave open"
    )

    def design(self) -> Design:
        """Build the design from the expanded formula terms."""
        effects = self.getOrDefault("effects")
        levels = self.getOrDefault("levels")
        return Design.of(*(Effect.of(fields, levels) for fields in effects))

    def with_features(self, df: DataFrame) -> DataFrame:
        """Drop rows with missing inputs and add a ``features`` vector for other MLlib estimators.

        The vector is sparse when that is more compact, and the column metadata names every term.
        """
        design, stages = self.design(), []
        rows = df.filter(self._is_known(df))
        for i, effect in enumerate(item for item in design.inputs if item.terms):
            # OneHotEncoder drops the last category and reads the category count from the metadata.
            num_categories = len(effect.terms) + 1
            nominal_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": num_categories}
            }
            category_index = F.expr(f"pmod({effect.cells.sql} - 1, {num_categories})")
            rows = rows.select(
                "*", category_index.alias(f"_cell_{i}", metadata=nominal_metadata)
            )
            rows = with_sql_columns(rows, {f"_scale_{i}": effect.scale})
            stages += [
                OneHotEncoder(inputCol=f"_cell_{i}", outputCol=f"_flags_{i}"),
                Interaction(
                    inputCols=[f"_flags_{i}", f"_scale_{i}"], outputCol=f"_effect_{i}"
                ),
            ]
        effect_cols = [stage.getOutputCol() for stage in stages[1::2]]
        stages.append(VectorAssembler(inputCols=effect_cols, outputCol="features"))
        pipeline = Pipeline(stages=stages)
        attributes = [{"idx": i, "name": term} for i, term in enumerate(design.terms)]
        metadata = {
            "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(attributes)}
        }
        features = F.col("features").alias("features", metadata=metadata)
        return (
            pipeline.fit(rows)
            .transform(rows)
            .select(*map(quoted, df.columns), features)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = LinearModel(
            self.getOrDefault("intercept"), self.getOrDefault("coefficients")
        )
        prediction_sql = f"if({self._is_known(dataset)}, {linear_prediction_sql(self.design(), [model])}, NULL)"
        return with_sql_columns(dataset, {"prediction": prediction_sql})

    def _is_known(self, df: DataFrame) -> str:
        fields = _fields(self.getOrDefault("effects"))
        require_columns(df, fields, "The table to score")
        return _complete_cases_filter(fields, list(self.getOrDefault("levels")))


def compute_formula_coefficients(df: DataFrame, formulas: Sequence[str]) -> DataFrame:
    """Fit each formula and return coefficients by ``formula`` (1-based) and ``position`` (0-based).

    The intercept comes first. Formulas with no complete cases produce no rows.
    """
    spark = df.sparkSession
    models = parallel_map(
        spark, lambda formula: FormulaRegression(formula=formula).fit(df), formulas
    )
    rows = [
        (formula_id, position, *row)
        for formula_id, model in enumerate(models, 1)
        if model.summary.n
        for position, row in enumerate(coefficient_rows(model.summary))
    ]
    return create_local_df(
        spark, rows, f"formula int, position int, {COEFFICIENT_COLUMNS}"
    )


def _resolve_formula(formula: str, df: DataFrame) -> tuple[str, list[list[str]]]:
    """Parse a formula into its outcome and the fields of each effect.

    Resolving it against an all-numeric schema makes ``RFormula`` emit one named feature per effect.
    """
    require_columns(
        df, _IDENTIFIER_PATTERN.findall(formula), f"The table for {formula!r}"
    )
    numeric_schema = ", ".join(f"{quoted(name)} double" for name in df.columns)
    empty_df = create_local_df(df.sparkSession, [], numeric_schema)
    try:
        resolved = RFormula(
            formula=formula, featuresCol="_terms", labelCol="_outcome"
        ).fit(empty_df)
    except IllegalArgumentException as error:
        raise FormulaError(
            f"{formula!r} is not a formula of the form 'y ~ a + b * c'."
        ) from error
    if "hasIntercept=false" in str(resolved):
        raise FormulaError(
            f"{formula!r} drops the intercept, which the labels' baselines need."
        )
    attributes = (
        resolved.transform(empty_df)
        .schema["_terms"]
        .metadata["ml_attr"]
        .get("attrs", {})
    )
    effects = {}
    for attribute in attributes.get("numeric", []):
        name = attribute["name"]
        fields = [name] if name in df.columns else list(dict.fromkeys(name.split(":")))
        effects.setdefault(frozenset(fields), fields)
    return formula.partition("~")[0].strip(), sorted(effects.values(), key=len)


def _fields(effects: Sequence[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(itertools.chain.from_iterable(effects)))


def _complete_cases_filter(
    fields: Sequence[str], categorical_cols: Sequence[str]
) -> str:
    predicates = (
        (
            f"{quoted(field)} IS NOT NULL"
            if field in categorical_cols
            else f"abs(double({quoted(field)})) < {literal(math.inf)}"
        )
        for field in fields
    )
    return " AND ".join(predicates) or "true"


def _collect_levels(
    df: DataFrame, categorical_cols: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each column's levels in code point order, stopping just past the term limit."""
    if not categorical_cols:
        return {}
    cast_exprs = ", ".join(f"string({quoted(field)})" for field in categorical_cols)
    levels_df = df.selectExpr(f"posexplode(array({cast_exprs}))").distinct()
    pairs = sorted(levels_df.take(MAX_TERMS + len(categorical_cols) + 1))
    return {
        field: [level for j, level in pairs if j == i]
        for i, field in enumerate(categorical_cols)
    }
