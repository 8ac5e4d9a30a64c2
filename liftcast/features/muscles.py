"""Classification of exercise names into muscle groups.

An exact-match rule takes precedence. Otherwise, the first keyword in priority order that is a substring of the
lowercased name applies, even within a word. If nothing matches, the group is null and the name is *unmapped*.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftcast.features.default_rules import (
    EXERCISES_BY_MUSCLE_GROUP,
    KEYWORDS_BY_MUSCLE_GROUP,
)
from liftcast.functions.columns import (
    with_pushdown_barrier,
    content_digest,
    coalesce_to_empty_string,
    coalesce_to_zero,
)
from liftcast.functions.text import sql_text
from liftcast.operators.joins import lookup_join
from liftcast.operators.reports import records_to_df
from liftcast.runtime import materialize
from liftcast.schemas import EXACT_RULES, KEYWORD_RULES

_LOWERCASE_NAME_COLUMN = "_lowered_name"
# Prefix lengths for the keyword join key. Each keyword uses the longest prefix its length allows.
_ANCHOR_LENGTHS = (1, 2, 3)


@dataclass(frozen=True)
class MuscleRules:
    """Exact-name rules and prioritised keyword rules.

    Up to ``inline_limit`` rules are compiled into a single CASE expression, which avoids a join.
    Larger rule sets stay distributed and are joined to the distinct names.
    """

    exact: DataFrame
    keywords: DataFrame
    inline_limit: int = 1_000

    @classmethod
    def default(cls, spark: SparkSession) -> Self:
        """Return the built-in rules for the standard exercise catalogue."""
        exact_rules = [
            dict(exercise_name=name, muscle_group=group)
            for group, names in EXERCISES_BY_MUSCLE_GROUP.items()
            for name in names
        ]
        keyword_rules = [
            dict(keyword=word, muscle_group=group)
            for group, words in KEYWORDS_BY_MUSCLE_GROUP.items()
            for word in words
        ]
        prioritised_rules = [
            dict(rule, priority=priority)
            for priority, rule in enumerate(keyword_rules, start=1)
        ]
        return cls(
            records_to_df(spark, exact_rules, EXACT_RULES),
            records_to_df(spark, prioritised_rules, KEYWORD_RULES),
        )

    def digest(self) -> str:
        """Return a checksum of both rule tables for change detection."""
        return " ".join(
            rules_df.agg(content_digest(rules_df.columns)).first()[0]
            for rules_df in (self.exact, self.keywords)
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add a ``muscle_group`` column based on ``exercise_name``."""
        if self._inlined is None:
            lookup_df = self.explain(df.select("exercise_name").distinct())
            return lookup_join(
                df, lookup_df.select("exercise_name", "muscle_group"), ["exercise_name"]
            )
        lowercased_df = df.withColumn(_LOWERCASE_NAME_COLUMN, F.lower("exercise_name"))
        return lowercased_df.withColumn(
            "muscle_group", with_pushdown_barrier(self._inlined)
        ).drop(_LOWERCASE_NAME_COLUMN)

    def explain(self, names_df: DataFrame) -> DataFrame:
        """Add ``muscle_group``, ``matched_by`` and the applied rule's ``keyword`` and ``priority`` to distinct names."""
        best_matches_df = (
            self.keyword_matches(
                names_df.select("exercise_name"), F.lower("exercise_name")
            )
            .groupBy("exercise_name")
            .agg(F.min("rule").alias("rule"))
        )
        exact_df = self.exact.withColumnRenamed("muscle_group", "exact_group")
        candidates_df = names_df.join(exact_df, "exercise_name", "left").join(
            best_matches_df, "exercise_name", "left"
        )
        is_exact = F.isnotnull("exact_group")
        return candidates_df.select(
            *names_df.columns,
            F.coalesce("exact_group", "rule.muscle_group").alias("muscle_group"),
            F.when(is_exact, "exact")
            .when(F.isnotnull("rule"), "keyword")
            .otherwise("none")
            .alias("matched_by"),
            F.when(~is_exact, F.col("rule.keyword")).alias("keyword"),
            F.when(~is_exact, F.col("rule.priority")).alias("priority"),
        )

    def keyword_matches(self, df: DataFrame, text: Column) -> DataFrame:
        """Return one row per input row and keyword ``rule`` whose keyword occurs in ``text``.

        A keyword can only match where its prefix does, so the search is an equi-join of prefixes to character n-grams.
        """
        ngrams = [
            F.regexp_extract_all("_text", F.lit(f"(?s)(?=(.{{{size}}}))"))
            for size in _ANCHOR_LENGTHS
        ]
        join_keys = F.array_distinct(F.concat(*ngrams))
        exploded_df = df.withColumn("_text", text).withColumn(
            "_anchor", F.explode(join_keys)
        )
        rules_df = self.keywords.select(
            F.left("keyword", F.lit(max(_ANCHOR_LENGTHS))).alias("_anchor"),
            F.struct(*KEYWORD_RULES.fieldNames()).alias("rule"),
        )
        matches_df = exploded_df.join(rules_df, "_anchor").where(
            F.contains("_text", "rule.keyword")
        )
        return matches_df.drop("_anchor", "_text")

    def groups(self) -> list[str]:
        """Return the distinct muscle groups in the rules, sorted in ascending order."""
        groups_df = (
            self.exact.select("muscle_group")
            .union(self.keywords.select("muscle_group"))
            .distinct()
        )
        return sorted(row.muscle_group for row in groups_df.collect())

    @cached_property
    def _inlined(self) -> Column | None:
        all_rules_df = self.exact.unionByName(self.keywords, allowMissingColumns=True)
        rules = all_rules_df.coalesce(1).take(self.inline_limit + 1)
        if len(rules) > self.inline_limit:
            return None
        names_by_group = defaultdict(list)
        for rule in rules:
            if rule.exercise_name is not None:
                names_by_group[rule.muscle_group].append(sql_text(rule.exercise_name))
        keyword_rules = sorted(
            (rule for rule in rules if rule.keyword is not None),
            key=lambda rule: rule.priority,
        )
        cases = [
            (f"exercise_name IN ({', '.join(names)})", group)
            for group, names in names_by_group.items()
        ]
        cases += [
            (
                f"contains({_LOWERCASE_NAME_COLUMN}, {sql_text(rule.keyword)})",
                rule.muscle_group,
            )
            for rule in keyword_rules
        ]
        when_clauses = " ".join(
            f"WHEN {condition} THEN {sql_text(group)}" for condition, group in cases
        )
        return (
            F.expr(f"CASE {when_clauses} END") if cases else F.lit(None).cast("string")
        )


def count_sessions_by_name(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``sessions`` by ``group_cols`` and exact exercise name, treating null names as empty strings."""
    return sessions.groupBy(
        *group_cols, coalesce_to_empty_string("exercise_name").alias("exercise_name")
    ).agg(F.count("*").alias("sessions"))


def classify_exercise_names(sessions: DataFrame, rules: MuscleRules) -> DataFrame:
    """Return each logged exercise name with its muscle group, match details, and session and athlete counts."""
    name_counts_df = sessions.groupBy(
        coalesce_to_empty_string("exercise_name").alias("exercise_name")
    ).agg(
        F.count("*").alias("sessions"), F.count_distinct("athlete_id").alias("athletes")
    )
    return rules.explain(materialize(name_counts_df)).select(
        "exercise_name", "muscle_group", "matched_by", "keyword", "sessions", "athletes"
    )


def summarize_keyword_usage(sessions: DataFrame, rules: MuscleRules) -> DataFrame:
    """For each keyword rule, count the names it matches, classifies and is overridden on, and find any shadowing rule."""
    name_counts_df = materialize(count_sessions_by_name(sessions))
    is_applied_rule = F.col("priority") == F.col("rule.priority")
    aggregations = {
        "names_matched": F.count("*"),
        "names_won": F.count_if(is_applied_rule),
        "sessions_won": F.sum(F.when(is_applied_rule, F.col("sessions"))),
        "names_overruled": F.count_if(
            F.col("muscle_group") != F.col("rule.muscle_group")
        ),
    }
    usage_df = (
        rules.keyword_matches(rules.explain(name_counts_df), F.lower("exercise_name"))
        .groupBy(F.col("rule.priority").alias("priority"))
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregations.items()])
    )
    shadowed_df = (
        rules.keyword_matches(rules.keywords, F.col("keyword"))
        .where(F.col("rule.priority") < F.col("priority"))
        .groupBy("priority")
        .agg(F.min("rule.priority").alias("shadowed_by"))
    )
    return (
        rules.keywords.join(usage_df, "priority", "left")
        .join(shadowed_df, "priority", "left")
        .select(
            *KEYWORD_RULES.fieldNames(),
            *[coalesce_to_zero(name).alias(name) for name in aggregations],
            "shadowed_by",
        )
    )
