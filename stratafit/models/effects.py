"""Additive models: a global mean plus one effect per key, each fitted to the residuals of earlier terms."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.sql import double, quoted, text
from stratafit.operators.imputation import impute_mean
from stratafit.operators.joins import (
    fits_broadcast,
    estimate_frequencies_per_key,
    lookup_join,
)
from stratafit.operators.totals import add_up
from stratafit.session import run_concurrently, create_local_dataframe
from stratafit.storage.scratch import materialize
from stratafit.storage.tables import OutputFolder

_TERMS_SCHEMA = "term_no int, name string, key string, after array<string>, penalty double, label string, mu double"


@dataclass(frozen=True)
class Term:
    """An additive effect, computed per value of `key` as sum(residual) / (row count + `penalty`).

    The residual is the label minus the mean and the terms named in `after`. The penalty shrinks
    the effects of rare values toward zero.
    """

    name: str
    key: str
    after: tuple[str, ...] = ()
    penalty: float = 0.0


def effect_column(name: str) -> str:
    """Return the name of the column that holds a term's effect."""
    return f"b_{name}"


@dataclass(frozen=True)
class EffectModel:
    """A fitted model: the mean `mu`, and for each key a table of counts, label sums and effects.

    The tables grow with the data, so they are kept as DataFrames. `mu` is None if the training set is empty.
    """

    label: str
    mu: float | None
    terms: tuple[Term, ...]
    tables: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, label: str, *terms: Term) -> EffectModel:
        """Fit the mean and the initial terms in one pass over rows with non-null labels."""
        agg_df = _aggregate_by_keys(df, label, _keys(terms), [])
        [(mu,)] = agg_df.selectExpr("sum(total) / sum(n)").collect()
        return cls(label, mu, (), {})._solve(agg_df, terms)

    def extend(self, df: DataFrame, *terms: Term) -> EffectModel:
        """Add terms on new keys with one more pass over the training data.

        The pass aggregates by all of the new keys at once, and the terms are then fitted sequentially
        from those aggregates. Low-cardinality keys should therefore be added in a single call.
        """
        fitted_names = [term.name for term in self.terms]
        dependencies = [
            name for name in fitted_names if any(name in term.after for term in terms)
        ]
        joined_df = df
        for key, columns in self._columns_by_key(dependencies).items():
            table = self.tables[key]
            joined_df = lookup_join(
                joined_df, table.select(key, *columns), key, counts=table
            )
        return self._solve(
            _aggregate_by_keys(joined_df, self.label, _keys(terms), dependencies), terms
        )

    def with_shrunk(self, name: str, shrunk_name: str, penalty: float) -> EffectModel:
        """Add a copy of a term with a different penalty, without rescanning the training data."""
        term = self.term(name)
        factor = f"(n + {double(term.penalty)}) / (n + {double(penalty)})"
        table = self.tables[term.key].withColumn(
            effect_column(shrunk_name),
            F.expr(f"{quoted(effect_column(name))} * ({factor})"),
        )
        shrunk_term = replace(term, name=shrunk_name, penalty=penalty)
        return replace(
            self,
            terms=(*self.terms, shrunk_term),
            tables={**self.tables, term.key: table},
        )

    def term(self, name: str) -> Term:
        """Return the term with the given name."""
        return {term.name: term for term in self.terms}[name]

    def attach(
        self, df: DataFrame, names: Sequence[str], impute: Sequence[str] = ()
    ) -> DataFrame:
        """Join the named effects onto `df`; they are null for keys not seen in training.

        For the terms in `impute`, missing effects are imputed with the mean over the other rows of `df`,
        so the result depends on the batch. Imputed rows are flagged in `<key>_unseen`.
        """
        columns_by_key = self._columns_by_key([*impute, *names])
        tables = {
            key: self.tables[key].select(key, *columns)
            for key, columns in columns_by_key.items()
        }
        joined_df = df
        counts = estimate_frequencies_per_key(
            df, [key for key in tables if not fits_broadcast(tables[key])]
        )
        for key, columns in columns_by_key.items():
            joined_df = lookup_join(joined_df, tables[key], key, counts=counts.get(key))
            if impute_cols := [
                column for column in columns if column in map(effect_column, impute)
            ]:
                joined_df = impute_mean(
                    joined_df.withColumn(f"{key}_unseen", F.isnull(impute_cols[0])),
                    impute_cols,
                )
        return joined_df

    def prediction(self, names: Sequence[str], unseen_as_zero: bool = False) -> str:
        """Return SQL for the mean plus the joined effects. Null effects propagate unless `unseen_as_zero` is set."""
        template = "coalesce({}, 0)" if unseen_as_zero else "{}"
        effect_exprs = (template.format(quoted(effect_column(name))) for name in names)
        return f"({' + '.join([double(self.mu), *effect_exprs])})"

    def long_form(self) -> DataFrame:
        """Return the model, including the mean, in long format: `term`, `term_key`, `n` and `effect`."""
        long_df = (
            self.tables[self.terms[0].key]
            .selectExpr(
                "'mu' AS term",
                "'' AS term_key",
                "sum(n) AS n",
                f"{double(self.mu)} AS effect",
            )
            .filter("n > 0")
        )
        for term in self.terms:
            effects_df = self.tables[term.key].selectExpr(
                text(term.name),
                f"string({quoted(term.key)})",
                "n",
                quoted(effect_column(term.name)),
            )
            long_df = long_df.union(effects_df)
        return long_df

    def save(self, folder: OutputFolder) -> None:
        """Write one table per key. The `terms` table, which `load` reads first, is written last."""
        run_concurrently(
            folder.spark,
            *(
                partial(folder.write, f"by_{key}", table)
                for key, table in self.tables.items()
            ),
        )
        term_rows = [
            (
                term_no,
                term.name,
                term.key,
                term.after,
                term.penalty,
                self.label,
                self.mu,
            )
            for term_no, term in enumerate(self.terms)
        ]
        folder.write(
            "terms",
            create_local_dataframe(folder.spark, term_rows, _TERMS_SCHEMA).coalesce(1),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> EffectModel:
        """Load a saved model."""
        rows = sorted(folder.read("terms").collect())
        terms = tuple(
            Term(row.name, row.key, tuple(row.after), row.penalty) for row in rows
        )
        tables = {key: folder.read(f"by_{key}") for key in _keys(terms)}
        return cls(rows[0].label, rows[0].mu, terms, tables)

    @classmethod
    def load_or_fit(
        cls, folder: OutputFolder, fit_fn: Callable[[], EffectModel]
    ) -> EffectModel:
        """Load a saved model, fitting and saving it first if none exists."""
        if not folder.table("terms").exists():
            fit_fn().save(folder)
        return cls.load(folder)

    def _columns_by_key(self, names: Iterable[str]) -> dict[str, list[str]]:
        columns: dict[str, list[str]] = {}
        for name in dict.fromkeys(names):
            columns.setdefault(self.term(name).key, []).append(effect_column(name))
        return columns

    def _solve(self, agg_df: DataFrame, terms: Sequence[Term]) -> EffectModel:
        """Fit the terms sequentially from the aggregates of a single pass."""
        model = self
        for key, group in groupby(terms, lambda term: term.key):
            if key in model.tables:
                raise ValueError(f"All terms on {key} must be fitted together.")
            new_terms = tuple(group)
            dependencies = [name for term in new_terms for name in term.after]
            joined_df = model.attach(
                agg_df,
                [
                    dep
                    for dep in dependencies
                    if effect_column(dep) not in agg_df.columns
                ],
            )
            table = model._effect_table(
                joined_df, new_terms, regroup=len(_keys(terms)) > 1
            )
            model = replace(
                model,
                terms=model.terms + new_terms,
                tables={**model.tables, key: table},
            )
        return model

    def _effect_table(
        self, agg_df: DataFrame, terms: Sequence[Term], regroup: bool
    ) -> DataFrame:
        """Build the effect table for terms that share a key. Set `regroup` if `agg_df` has a finer grain."""
        key = terms[0].key
        columns = {term: quoted(effect_column(term.name)) for term in terms}
        residual_exprs = (
            f"total - n * {self.prediction(term.after)} AS {name}"
            for term, name in columns.items()
        )
        sums_df = agg_df.selectExpr(quoted(key), "n", "total", *residual_exprs)
        if regroup:
            sums_df = materialize(add_up(sums_df, key))
        effect_exprs = (
            f"{name} / (n + {double(term.penalty)}) AS {name}"
            for term, name in columns.items()
        )
        return sums_df.selectExpr(quoted(key), "n", "total", *effect_exprs)


def _keys(terms: Iterable[Term]) -> list[str]:
    return list(dict.fromkeys(term.key for term in terms))


def _aggregate_by_keys(
    df: DataFrame, label: str, keys: Sequence[str], effects: Sequence[str]
) -> DataFrame:
    """Group by `keys` and compute the row count `n`, the label sum `total` and the mean of each joined effect."""
    mean_exprs = (
        F.expr(f"avg({name}) AS {name}")
        for name in map(quoted, map(effect_column, effects))
    )
    agg_df = df.groupBy(*keys).agg(
        F.expr("count(*) AS n"), F.expr(f"sum({quoted(label)}) AS total"), *mean_exprs
    )
    return materialize(agg_df)
