"""Credential detection in text, including multi-part credentials.

Some strings are sensitive on their own. Others, such as a username, short password or host, are
common in ordinary text and sensitive only in combination. These *weak* parts are reported when a
complementary part is nearby in the same scope, a block delimited by blank lines or section headers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmill.llm.documents import let, row_key, text_or_empty
from tabmill.storage import store

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maximum distance between two parts of a credential, in code points.
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class Rule:
    """A rule that reports each full match of ``pattern`` whose ``group`` has at least ``min_chars``.

    ``keywords`` is an optional case-insensitive prefilter: texts containing none of them are not
    scanned. Keywords must be lowercase, and every matching text must contain at least one.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    is_weak: bool = False
    keywords: Sequence[str] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_URL_CHAR_PATTERN = r"""[^\s/@"'<>]"""

RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=12,
        keywords=("passw", "secret", "token", "key"),
    ),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    Rule("hex", SECRET, "[0-9a-f]{16,}"),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{3,}}",
        is_weak=True,
        keywords=("user", "login", "client", "account", "key"),
    ),
    Rule(
        "short_secret",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd)?|pwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        is_weak=True,
        keywords=("pass", "pwd", "secret", "token", "key"),
    ),
    Rule(
        "bare_key",
        SECRET,
        r"(?<![A-Za-z0-9+/.])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
        is_weak=True,
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]{{4,}}",
        is_weak=True,
        keywords=("host", "server", "endpoint"),
    ),
    # Components of a URL such as scheme://user:password@host.
    *(
        Rule(kind, role, pattern, is_weak=True, keywords=("://",))
        for kind, role, pattern in (
            ("account", IDENTIFIER, rf"(?<=://)[\w.%+-]++(?=:{_URL_CHAR_PATTERN}++@)"),
            (
                "short_secret",
                SECRET,
                rf"(?<=:)(?<=://[\w.%+-]{{0,256}}:){_URL_CHAR_PATTERN}++(?=@)",
            ),
            ("endpoint", ENDPOINT, rf"(?<=://){_URL_CHAR_PATTERN}{{4,}}+(?!@)"),
            (
                "endpoint",
                ENDPOINT,
                rf"(?<=@)(?<=://{_URL_CHAR_PATTERN}{{1,1024}}@){_URL_CHAR_PATTERN}+",
            ),
        )
    ),
)

_SCOPE_BREAK = Rule(
    "scope_break", "", r"\n[\t\r ]*+(?:---|\[[^\]\n]{1,80}\])?[\t\r ]*+(?=\n)"
)


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Return a rule's matches, each with its length and end offset from the previous match's end."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.struct(
            F.length(match).alias("length"),
            (F.length(gap) + F.length(match)).alias("advance"),
            (F.length(value) >= rule.min_chars).alias("is_long_enough"),
            F.lit(rank).alias("rank"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_match_array)


def _all_matches(text: Column, rules: Sequence[Rule]) -> Column:
    def apply_rules(lower_text: Column) -> Column:
        def prefilter_text(rule: Rule) -> Column:
            keyword_checks = [lower_text.contains(keyword) for keyword in rule.keywords]
            return (
                F.when(reduce(or_, keyword_checks), text).otherwise("")
                if keyword_checks
                else text
            )

        return F.concat(
            *(
                _matches(prefilter_text(rule), rule, rank)
                for rank, rule in enumerate(rules)
            )
        )

    return let(F.lower(text), apply_rules)


def find_candidate_parts(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each part's ``doc_id``, ``row_key``, ``scope``, ``start``, ``end`` and rule metadata.

    Matches are leftmost and non-overlapping within a rule. Positions are zero-based code point
    offsets, and ``rank`` is the rule's index in ``rules``. Duplicate rows are reported once.
    """
    text = text_or_empty()
    rule_matches = _all_matches(text, rules)
    scope_breaks = _matches(text, _SCOPE_BREAK, len(rules))
    with_breaks = let(
        rule_matches,
        lambda parts: F.when(F.size(parts) > 0, F.concat(parts, scope_breaks)),
    )
    matches = docs.select(
        "doc_id", row_key(docs).alias("row_key"), with_breaks.alias("found")
    )
    matches = matches.select("doc_id", "row_key", F.posexplode_outer("found")).where(
        "pos >= 0"
    )
    deduplicated = (
        matches.distinct()
        .repartition("row_key")
        .select("doc_id", "row_key", "pos", "col.*")
    )

    end = F.sum("advance").over(Window.partitionBy("row_key", "rank").orderBy("pos"))
    with_offsets = deduplicated.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    is_break = F.col("rank") == len(rules)
    scope = F.count_if(is_break).over(Window.partitionBy("row_key").orderBy("start"))
    rule_cols = [
        F.lit([getattr(rule, field) for rule in rules])[F.col("rank")].alias(field)
        for field in ("kind", "role", "is_weak")
    ]
    parts = with_offsets.withColumn("scope", scope).where(
        ~is_break & F.col("is_long_enough")
    )
    candidates = parts.select(
        "doc_id", "row_key", "scope", "start", "end", "rank", *rule_cols
    )
    return _drop_overlapping_weak_parts(candidates)


def _drop_overlapping_weak_parts(parts: DataFrame) -> DataFrame:
    """Drop weak parts that overlap a strong part with the same role, as they are duplicates."""
    is_strong = ~F.col("is_weak")
    role_window = Window.partitionBy("row_key", "role")
    last_end = F.max(F.when(is_strong, F.col("end"))).over(role_window.orderBy("start"))
    next_start = F.min(F.when(is_strong, F.col("start"))).over(
        role_window.orderBy(F.desc("start"))
    )
    overlaps = (last_end > F.col("start")) | (next_start < F.col("end"))
    flagged = parts.withColumn("is_echo", ~is_strong & overlaps.eqNullSafe(True))
    return flagged.where("NOT is_echo").drop("is_echo")


def link_parts(parts: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add ``partners``, the sorted kinds of in-scope complementary parts within ``max_distance``.

    A secret complements an identifier or an endpoint. The range join uses bins of ``max_distance``
    code points, so each part is compared only with nearby parts rather than its whole scope.
    """

    def explode_bins(margin: int) -> DataFrame:
        bins_expr = f"sequence(floor((start - {margin}) / {max_distance}), (end + {margin}) div {max_distance})"
        return parts.withColumn("stretch", F.explode(F.expr(bins_expr)))

    join_keys = ["row_key", "scope", "stretch"]
    others = explode_bins(0).select(
        *join_keys, F.struct("kind", "role", "start", "end").alias("other")
    )
    is_partner = F.expr(
        f"(role = '{SECRET}') != (other.role = '{SECRET}')"
        f" AND other.start <= end + {max_distance} AND start <= other.end + {max_distance}"
    )
    partners = F.sort_array(F.collect_set(F.when(is_partner, F.col("other.kind"))))
    neighbours = explode_bins(max_distance).join(others, join_keys)
    return neighbours.groupBy(*parts.columns).agg(partners.alias("partners"))


def find_credentials(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return the strong and linked weak parts from `find_candidate_parts`, with their ``partners``.

    Documents without findings produce no rows. Secret values are never copied or shuffled.
    """
    linked = link_parts(store(find_candidate_parts(docs, rules)), max_distance)
    return linked.where(~F.col("is_weak") | (F.size("partners") > 0))
