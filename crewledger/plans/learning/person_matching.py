"""Record linkage for contractors who appear on the roster under a different id.

A name match is weak evidence in a large company, so it is weighted by name rarity and supported by other attributes:
the employee holds a position that the contractor worked in, or was hired around the end of an engagement. Contractors
are joined to employee counts per name and blocking key, which avoids a pairwise join of people who share a name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.conditions import holds
from crewledger.functions.dates import month_sequence
from crewledger.functions.text import name_words
from crewledger.operators.joins import anti_join, flag_matching, semi_join, lookup_join
from crewledger.operators.rows import stack
from crewledger.plans.inputs import SourceTables
from crewledger.sources.scratch import checkpointed

# A hire date matches an engagement if it falls within this many months before or after the engagement's end.
_MONTHS_BEFORE, _MONTHS_AFTER = 1, 3
# A fuzzy match is this many times as likely to be coincidental, for each candidate spelling of the name.
_TYPO_PENALTY = 3
# Short words are one typo away from many others, so the penalty is added again for each letter below this length.
_SHORT_WORD_LENGTH = 4


def with_spelling_variants(df: DataFrame, staff: DataFrame) -> DataFrame:
    """Return each input row, plus a copy with a higher ``doubt`` penalty for each staff name one typo away.

    A name with no exact match in ``staff`` can match one that differs in a single word, if deleting at most one letter
    from each word makes them equal. The join key combines that variant with all the other words, keeping fan-out low.
    """

    def explode_deletion_keys(names: DataFrame) -> DataFrame:
        hashes_sql = "transform(sequence(1, length(word) + 1), place -> xxhash64(rest, overlay(word, '', place, 1)))"
        return (
            names.selectExpr("name", "explode(split(name, ' ')) AS word")
            .selectExpr("*", "xxhash64(array_remove(split(name, ' '), word)) AS rest")
            .selectExpr(
                "name",
                "length(word) AS letters",
                f"explode(array_distinct({hashes_sql})) AS stem",
            )
        )

    unmatched_names = anti_join(df.select("name").distinct(), staff, ["name"])
    staff_keys = explode_deletion_keys(staff.select("name").distinct()).selectExpr(
        "name AS meant", "stem"
    )
    similar_names = (
        explode_deletion_keys(unmatched_names)
        .join(staff_keys, "stem")
        .groupBy("name")
        .agg(
            F.collect_set("meant").alias("meanings"), F.min("letters").alias("letters")
        )
    )
    penalty = (
        _TYPO_PENALTY
        * F.array_size("meanings")
        * (1 + F.greatest(_SHORT_WORD_LENGTH - F.col("letters"), F.lit(0)))
    )
    variants = lookup_join(df, similar_names, ["name"], "inner").withColumn(
        "name", F.explode("meanings")
    )
    return stack(
        [
            df.withColumn("doubt", F.lit(1)),
            variants.select(*df.columns, penalty.alias("doubt")),
        ]
    )


def find_best_candidates(engagements: DataFrame, staff: DataFrame) -> DataFrame:
    """Return the ``evidence`` least likely to be coincidental for each contractor with a name match in ``staff``.

    ``candidates`` counts the employees who match that evidence, ``candidate_id`` is one of them, and
    ``chance_matches`` is the expected number of coincidental matches. Both inputs need a normalised ``name`` column.
    """
    staff_count = max(staff.count(), 1)
    blocking_cols = ["evidence", "seat", "month"]
    staff_keys = _explode_blocking_keys(
        staff.withColumn("month", F.trunc("hire_date", "month")), "employee_id"
    )
    candidate_counts = staff_keys.groupBy("name", *blocking_cols).agg(
        F.count("*").alias("candidates"), F.min("employee_id").alias("candidate_id")
    )
    key_frequencies = staff_keys.groupBy(*blocking_cols).agg(
        (F.count("*") / staff_count).alias("share")
    )

    name_matches = checkpointed(
        semi_join(with_spelling_variants(engagements, staff), staff, ["name"])
    )
    end = F.col("assignment_end")
    hire_months = F.explode_outer(
        month_sequence(
            F.add_months(end, -_MONTHS_BEFORE), F.add_months(end, _MONTHS_AFTER)
        )
    )
    contractor_keys = _explode_blocking_keys(
        name_matches.withColumn("month", hire_months), "contractor_id", "doubt"
    ).distinct()
    # A fuzzy name match alone is not enough evidence.
    contractor_keys = contractor_keys.filter("doubt = 1 OR evidence <> 'name'")
    contractor_keys = lookup_join(
        contractor_keys, key_frequencies, blocking_cols, "inner", match_nulls=True
    )
    contractor_keys = lookup_join(
        contractor_keys, candidate_counts, ["name", *blocking_cols], match_nulls=True
    )
    contractor_keys = lookup_join(
        contractor_keys,
        _estimate_name_frequencies(name_matches, staff, staff_count),
        ["name"],
    )
    return (
        contractor_keys.groupBy(
            "contractor_id",
            F.expr("if(doubt > 1, 'similar ' || evidence, evidence)").alias("evidence"),
        )
        .agg(
            F.expr("float(sum(namesakes * share * doubt)) AS chance_matches"),
            F.sum("candidates").alias("candidates"),
            F.min("candidate_id").alias("candidate_id"),
        )
        .filter(F.col("candidates") > 0)
        .groupBy("contractor_id")
        .agg(
            F.min(
                F.struct("chance_matches", "candidates", "evidence", "candidate_id")
            ).alias("best")
        )
        .select("contractor_id", "best.*")
    )


def link_contractors(
    engagements: DataFrame, employees: DataFrame, max_chance: float
) -> DataFrame:
    """Return one row per contractor with a match ``status`` and the resolved ``person_id``.

    ``same_id``: the id is on the roster. ``matched``: exactly one employee matches on more than the name, with at most
    ``max_chance`` expected coincidental matches, and no other contractor meets these criteria for that employee.
    ``possible``: one employee matches, but needs manual review. ``ambiguous``: several match. ``unmatched``: none do.
    Only the first two resolve to the employee's id.
    """
    staff = checkpointed(
        employees.select("employee_id", "position_id", "hire_date", _normalised_name())
    )
    engagements = checkpointed(
        engagements.withColumnRenamed("employee_id", "contractor_id")
        .filter(F.isnotnull("contractor_id"))
        .select(
            "contractor_id",
            "row_id",
            "employee_name",
            "position_id",
            "assignment_end",
            _normalised_name(),
        )
    )
    contractors = engagements.groupBy("contractor_id").agg(
        F.max_by("employee_name", F.struct(F.isnotnull("name"), "row_id")).alias(
            "contractor_name"
        )
    )
    roster_ids = staff.select(F.col("employee_id").alias("contractor_id"))
    contractors = flag_matching(contractors, roster_ids, ["contractor_id"], "on_roster")
    matches = checkpointed(
        contractors.join(
            find_best_candidates(engagements, staff), "contractor_id", "left"
        )
    )

    is_confident_match = holds(
        ~F.col("on_roster")
        & (F.col("candidates") == 1)
        & (F.col("evidence") != "name")
        & (F.col("chance_matches") <= max_chance)
    )
    match_counts = (
        matches.filter(is_confident_match)
        .groupBy("candidate_id")
        .agg(F.count("*").alias("claims"))
    )
    status = (
        F.when(F.col("on_roster"), "same_id")
        .when(is_confident_match & (F.col("claims") == 1), "matched")
        .when(F.col("candidates") == 1, "possible")
        .when(F.col("candidates") > 1, "ambiguous")
        .otherwise("unmatched")
    )

    def override_if_on_roster(value: Column, override: Column | int | str) -> Column:
        return F.when(F.col("on_roster"), override).otherwise(value)

    unique_candidate_id = F.when(F.col("candidates") == 1, F.col("candidate_id"))
    return lookup_join(matches, match_counts, ["candidate_id"]).select(
        "contractor_id",
        "contractor_name",
        status.alias("status"),
        override_if_on_roster(unique_candidate_id, F.col("contractor_id")).alias(
            "employee_id"
        ),
        F.when(status == "matched", F.col("candidate_id"))
        .otherwise(F.col("contractor_id"))
        .alias("person_id"),
        override_if_on_roster(F.col("evidence"), "id").alias("evidence"),
        override_if_on_roster(F.coalesce("candidates", F.lit(0)), 1).alias(
            "candidates"
        ),
        override_if_on_roster(F.col("chance_matches").cast("double"), 0).alias(
            "chance_matches"
        ),
    )


def _normalised_name() -> Column:
    words = name_words("employee_name")
    return F.nullif(F.array_join(words, " "), F.lit("")).alias("name")


def _explode_blocking_keys(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each row into one per evidence type that its position and month allow, with the key values to compare."""
    position = F.col("position_id")
    month = F.col("month")

    def build_key(name: str, by_position: bool, by_month: bool) -> Column:
        is_usable = (position.isNotNull() | F.lit(not by_position)) & (
            month.isNotNull() | F.lit(not by_month)
        )
        key_cols = [
            F.when(F.lit(by_position), position).alias("seat"),
            F.when(F.lit(by_month), month).alias("month"),
        ]
        return F.struct(F.when(is_usable, name).alias("evidence"), *key_cols)

    blocking_keys = F.array(
        build_key("name", by_position=False, by_month=False),
        build_key("name, hire date", by_position=False, by_month=True),
        build_key("name, seat", by_position=True, by_month=False),
        build_key("name, hire date, seat", by_position=True, by_month=True),
    )
    return df.select(*keep_cols, "name", F.inline(blocking_keys)).filter(
        F.isnotnull("evidence")
    )


def _estimate_name_frequencies(
    df: DataFrame, staff: DataFrame, staff_count: int
) -> DataFrame:
    """Estimate the number of employees with each name in ``df``, assuming that words occur independently."""
    word = F.explode(F.split("name", " ")).alias("word")
    word_frequencies = (
        staff.select(word)
        .groupBy("word")
        .agg((F.count("*") / staff_count).alias("share"))
    )
    words = lookup_join(
        df.select("name").distinct().select("name", word), word_frequencies, ["word"]
    )
    return words.groupBy("name").agg(
        (F.product("share") * staff_count).alias("namesakes")
    )


def match_contractors_to_staff(
    spark: SparkSession, data_dir: str, *, max_chance: float = 0.01
) -> DataFrame:
    """Identify contractors who are on the roster under another id, to avoid double counting in headcount."""
    inputs = SourceTables(spark, data_dir)
    return link_contractors(inputs.engagements, inputs.employees, max_chance)
