"""Remove lines whose template recurs across documents, using a fixed-depth parse tree (Drain; He et al., 2017).

Tokens containing a digit, ``@`` or ``://`` are masked as variables up front. A line's token count and leading tokens
determine its *leaf*. Drain processes the lines of a leaf sequentially; this implementation aggregates them, so the
result is independent of input order. A token is *fixed* if many of the leaf's distinct lines have it at the same
position. Lines with enough fixed tokens share the leaf's *main* template, in which the positions that differ are
variables.

As the corpus grows, more templates and prose collide in each leaf, until no template dominates it. Each leaf therefore
also has *branches*: groups of lines that match exactly on enough of the eight segments of their remaining tokens,
regardless of leaf size. To handle templates with variables in most segments, lines that match on their most frequent,
or rarest, recurring tokens also form a branch. A line outside the main template is assigned to its largest branch. Any
remaining line is its own template.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.columns import broadcast_if_small, min_row_key, let, row_key
from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialise_as_parquet

WILDCARD = "<*>"

_VARIABLE_TOKEN = r"(?<![^ ])(?=[^ ]*?(?:[0-9@]|://))[^ ]+"
_NUM_PARTS = 8


@dataclass(frozen=True)
class ParseTreeConfig:
    """Thresholds for grouping lines and detecting recurring templates. Exact duplicates count as one document.

    A token is fixed if it occurs in at least ``min_documents`` and ``fixed_share`` of a leaf's distinct lines. A line
    matches the main template if at least ``similarity`` of its tokens after the ``leading_tokens`` are fixed. A branch
    requires the same line count and similarity, but no minimum share of the leaf.

    Short lines must appear in ``min_documents`` to count as recurring; *long* lines (at least ``long_tokens`` or
    ``long_bytes``) need only two. Masked tokens count towards the length only if the line is repeated verbatim.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.5
    fixed_share: float = 0.25
    long_tokens: int = 6
    long_bytes: int = 40


def drop_recurring_lines(
    docs: DataFrame,
    config: ParseTreeConfig = ParseTreeConfig(),
    *,
    keep_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, preserving all rows and columns.

    With ``keep_first``, each template is retained in the document with the lowest id, so one of a group of near
    duplicates stays intact. ``count_as`` names a column to add or replace with the number of lines dropped.

    Lines are split on ``\\n`` and have no length limit. Blank lines are always kept. A line with only variable tokens,
    such as a row of numbers, is dropped only if it recurs verbatim. Null texts stay null, and a text with every line
    dropped becomes empty. Duplicate rows get the same result, null ids sort last, and empty input returns no rows.
    """
    lines = _find_recurring_lines(docs, config)
    if keep_first:
        lines = lines.filter("row <> first")
    lines_to_drop = lines.groupBy("row").agg(F.collect_set("line_no").alias("dropped"))

    def remove_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
        )
        return F.concat_ws(
            "\n", F.transform(retained_indices, lambda line_no: all_lines[line_no])
        )

    text = F.col("doc.text")
    cleaned_text = F.when(F.isnull("dropped"), text).otherwise(
        let(F.split(text, "\n"), remove_lines)
    )
    doc = F.col("doc").withField("text", cleaned_text)
    if count_as:
        doc = doc.withField(
            count_as, F.zeroifnull(F.array_size("dropped")).cast("bigint")
        )
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("doc"))
    return lookup_join(keyed_docs, lines_to_drop, ["row"]).select(
        F.inline(F.array(doc))
    )


def find_recurring_templates(
    docs: DataFrame, config: ParseTreeConfig = ParseTreeConfig()
) -> DataFrame:
    """Return the text of each recurring ``template`` with its counts of matching ``documents`` and ``lines``."""
    lines = _find_recurring_lines(docs, config)
    forms = materialise_as_parquet(
        lines.groupBy("template_id", "documents", "masked").agg(
            F.count("*").alias("lines")
        )
    )
    # Most templates have a single masked form that serves as their text; only the rest need per-token comparison.
    multi_form_ids = broadcast_if_small(
        forms.groupBy("template_id").count().filter("count > 1").select("template_id")
    )
    single_form_templates = lookup_join(
        forms, multi_form_ids, ["template_id"], "left_anti"
    ).selectExpr("masked AS template", "documents", "lines")
    template_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    return (
        lookup_join(forms, multi_form_ids, ["template_id"], "left_semi")
        .select(
            "template_id",
            "documents",
            "lines",
            F.posexplode(F.split("masked", " ")).alias("place", "token"),
        )
        .groupBy("template_id", "documents", "place")
        .agg(template_token.alias("token"), F.sum("lines").alias("lines"))
        .groupBy("template_id", "documents", "lines")
        .agg(
            F.concat_ws(
                " ", F.sort_array(F.collect_list(F.struct("place", "token")))["token"]
            ).alias("template")
        )
        .select("template", "documents", "lines")
        .unionByName(single_form_templates)
    )


def _find_recurring_lines(docs: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Return lines that match a recurring template, with the template's ``documents`` count and ``first`` row key."""
    parsed = _parse_lines(docs, config)
    # Skip single-line leaves, which cannot contain repeats. Only their hashes are shuffled.
    candidate_leaves = (
        parsed.groupBy("leaf")
        .count()
        .filter(F.col("count") >= min(2, config.min_documents))
    )
    lines = lookup_join(parsed, broadcast_if_small(candidate_leaves), ["leaf"], "inner")
    lines = materialise_as_parquet(lines.withColumn("form", F.xxhash64("masked")))

    forms = (
        lines.filter(F.col("count") >= config.min_documents)
        .select("leaf", "form", "masked")
        .distinct()
    )
    template_lookup = materialise_as_parquet(_assign_template_ids(forms, config))
    constant_text = F.trim(
        F.replace(F.concat("masked", F.lit(" ")), F.lit(f"{WILDCARD} "))
    )
    flagged_lines = lines.withColumn("long", _is_long(constant_text, config))
    assigned_lines = lookup_join(flagged_lines, template_lookup, ["form"]).withColumn(
        "template_id", F.coalesce("template_id", "form")
    )
    templates = materialise_as_parquet(
        _find_recurring_template_ids(assigned_lines, config)
    )

    unmatched_lines = lookup_join(
        assigned_lines.filter(F.isnotnull("wording")),
        templates,
        ["template_id"],
        "left_anti",
    )
    verbatim_lines = unmatched_lines.withColumns(
        {"template_id": F.col("wording"), "long": F.lit(True)}
    )
    exact_duplicates = lookup_join(
        verbatim_lines,
        _find_recurring_template_ids(verbatim_lines, config),
        ["template_id"],
        "inner",
    )
    return lookup_join(assigned_lines, templates, ["template_id"], "inner").unionByName(
        exact_duplicates
    )


def _find_recurring_template_ids(
    lines: DataFrame, config: ParseTreeConfig
) -> DataFrame:
    """Return each ``template_id`` found in enough ``documents`` for its length, with its ``first`` row key."""
    doc_count = F.count_distinct("row.text_key").alias("documents")
    return (
        lines.groupBy("template_id")
        .agg(
            doc_count,
            min_row_key(F.col("row")).alias("first"),
            F.bool_or("long").alias("long"),
        )
        .filter(
            (F.col("documents") >= config.min_documents)
            | (F.col("long") & (F.col("documents") >= 2))
        )
        .drop("long")
    )


def _assign_template_ids(forms: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Map each distinct line (``form``) that shares a template to a ``template_id``: its leaf, or else its branch."""
    leaf_sizes = (
        forms.groupBy("leaf")
        .agg(F.count("*").alias("forms"))
        .filter(F.col("forms") >= config.min_documents)
    )
    eligible_forms = materialise_as_parquet(
        lookup_join(forms, broadcast_if_small(leaf_sizes), ["leaf"], "inner")
    )
    candidates = materialise_as_parquet(_with_common_fields(eligible_forms, config))
    fixed_fields = F.filter(
        "common", lambda field: field["support"] >= F.col("forms") * config.fixed_share
    )
    return (
        candidates.filter(F.size(fixed_fields) >= F.col("needed"))
        .select("form", "leaf")
        .unionByName(
            _assign_largest_branch(candidates, config), allowMissingColumns=True
        )
        .groupBy("form")
        .agg(F.coalesce(F.max("leaf"), F.max("branch")).alias("template_id"))
    )


def _with_common_fields(forms: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Return each ``form`` with at least ``needed`` ``common`` fields, listing the fields by descending ``support``.

    A field is a (position, token) pair. It is common if at least ``min_documents`` forms in the leaf contain it. Only
    common fields can be part of a template.
    """
    tail = let(
        F.split("masked", " "),
        lambda tokens: F.slice(tokens, config.leading_tokens + 1, F.size(tokens)),
    )
    fields = (
        forms.select("leaf", "form", "forms", F.explode(F.array(tail)).alias("tail"))
        .withColumn("length", F.size("tail"))
        .select(
            "leaf",
            "form",
            "forms",
            "length",
            F.posexplode("tail").alias("place", "token"),
        )
        .withColumn("field", F.xxhash64("leaf", "place", "token"))
    )
    common_fields = (
        fields.groupBy("field")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= config.min_documents)
    )
    return (
        lookup_join(fields, broadcast_if_small(common_fields), ["field"], "inner")
        .groupBy("leaf", "form", "forms", "length")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("support", "place", "token")), asc=False
            ).alias("common")
        )
        .withColumn(
            "needed",
            F.greatest(F.ceil(F.col("length") * config.similarity), F.lit(1)).cast(
                "int"
            ),
        )
        .filter(F.size("common") >= F.col("needed"))
    )


def _assign_largest_branch(candidates: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Assign each ``form`` to its largest ``branch``, omitting forms with no branch of the minimum size."""
    members = candidates.select(
        "form", F.inline(F.concat(_branches_by_parts(), _branches_by_support()))
    )
    eligible_branches = (
        members.groupBy("branch").count().filter(F.col("count") >= config.min_documents)
    )
    largest_branch = F.max(F.struct("count", "choice", "branch"))["branch"].alias(
        "branch"
    )
    return (
        lookup_join(members, broadcast_if_small(eligible_branches), ["branch"], "inner")
        .groupBy("form")
        .agg(largest_branch)
    )


def _branches_by_parts() -> Column:
    """Enumerate left-to-right segment combinations reaching ``needed`` fields, using segments of only common fields."""
    min_fields = F.col("needed")

    def build_segment(index: int) -> Column:
        start, end = (
            F.floor(F.col("length") * boundary / _NUM_PARTS)
            for boundary in (index, index + 1)
        )

        def to_branch_if_complete(fields: Column) -> Column:
            is_complete = (end > start) & (F.size(fields) == end - start)
            return F.when(
                is_complete,
                _branch_struct(F.xxhash64(fields), F.lit(1 << index), F.size(fields)),
            )

        return let(
            F.filter("common", lambda field: field["place"].between(start, end - 1)),
            to_branch_if_complete,
        )

    def extend_branches(branches: Column, segment: Column) -> Column:
        def append_segment(branch: Column) -> Column:
            key = F.xxhash64(branch["branch"], segment["branch"])
            return _branch_struct(
                key,
                branch["choice"] + segment["choice"],
                branch["agreeing"] + segment["agreeing"],
            )

        return F.concat(
            branches,
            F.transform(
                F.filter(branches, lambda branch: branch["agreeing"] < min_fields),
                append_segment,
            ),
        )

    root = F.array(_branch_struct(F.col("leaf"), F.lit(0), F.lit(0)))
    branches = F.aggregate(
        F.array_compact(F.array(*map(build_segment, range(_NUM_PARTS)))),
        root,
        extend_branches,
    )
    return F.filter(branches, lambda branch: branch["agreeing"] >= min_fields)


def _branches_by_support() -> Column:
    """Build branches from the ``needed`` most frequent and ``needed`` rarest common fields, regardless of position."""
    min_fields = F.col("needed")
    fields_by_choice = {
        -1: F.slice("common", 1, min_fields),
        -2: F.slice("common", -min_fields, min_fields),
    }
    return F.array(
        *(
            _branch_struct(F.xxhash64("leaf", fields), F.lit(choice), min_fields)
            for choice, fields in fields_by_choice.items()
        )
    )


def _branch_struct(key: Column, choice: Column, match_count: Column) -> Column:
    """Build a branch struct. ``choice`` distinguishes a line's branches and breaks ties between those of equal size."""
    return F.struct(
        key.alias("branch"), choice.alias("choice"), match_count.alias("agreeing")
    )


def _parse_lines(docs: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Return each non-blank line's document ``row`` key, ``line_no``, ``masked`` tokens and ``leaf``.

    For long lines with masked tokens, ``wording`` holds the hash of the unmasked line.
    """
    keyed_docs = docs.select(row_key().alias("row"), "text")
    lines = keyed_docs.select(
        "row",
        F.posexplode(F.transform(F.split("text", "\n"), _normalise_whitespace)).alias(
            "line_no", "line"
        ),
    )
    line, masked = F.col("line"), F.col("masked")
    lines = lines.filter(line != "").withColumn(
        "masked", F.explode(F.array(_mask_variable_tokens(line)))
    )
    leaf_key = F.xxhash64(
        _token_count(masked), F.substring_index(masked, " ", config.leading_tokens)
    )
    unmasked_hash = F.when((line != masked) & _is_long(line, config), F.xxhash64(line))
    return lines.select(
        "row",
        "line_no",
        "masked",
        leaf_key.alias("leaf"),
        unmasked_hash.alias("wording"),
    )


def _normalise_whitespace(line: Column) -> Column:
    """Trim the line and collapse whitespace to single spaces. Most lines skip the regex replacement."""
    needs_normalising = line.rlike(r"[\x09-\x0D]") | line.contains("  ")
    return F.trim(
        F.when(needs_normalising, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _mask_variable_tokens(line: Column) -> Column:
    """Replace variable tokens in a normalised line with wildcards, unless every token is variable."""
    masked = F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)
    masked_or_original = let(
        masked,
        lambda template: F.when(template.rlike(r"[^<*> ]"), template).otherwise(line),
    )
    return F.when(line.rlike("[0-9@/]"), masked_or_original).otherwise(line)


def _is_long(text: Column, config: ParseTreeConfig) -> Column:
    return (F.octet_length(text) >= config.long_bytes) | (
        _token_count(text) >= config.long_tokens
    )


def _token_count(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1
