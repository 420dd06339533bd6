"""URL filtering with allow and block rules on host and path, without joining pages to rules.

Each URL generates a small set of candidate rules: host suffixes combined with path prefixes, limited to the shapes
(host depth, path length and verdict) found in the rule table. The candidates of all pages form the universe of a
:class:`BloomCascade`, which tests exactly which candidates are real rules. Rules are then evaluated in a single
projection over the scan.

URLs can be any length. Every row gets a verdict, including rows with a null or duplicate id, and duplicate rules count
once. Empty input produces empty output, an empty rule table yields the default verdict, and extra columns are ignored.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sql import literals
from arborline.llm.bloom_cascade import BloomCascade
from arborline.llm.phrase_index import ascii_lower
from arborline.llm.tables import load

# (verdict, host, path)
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
VERDICTS = ("allow", "block")
MAX_RULE_SHAPES = 10_000

URL_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def _struct_array(rows: Iterable[Iterable[str | int]], fields: str) -> str:
    return f"CAST(array({', '.join(f'struct({literals(row)})' for row in rows)}) AS array<struct<{fields}>>)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]] = DEFAULT_RULES
) -> DataFrame:
    return spark.sql(
        f"SELECT inline({_struct_array(rules, 'verdict string, host string, path string')})"
    )


def _candidate_rules(rules: DataFrame) -> str:
    """Build a SQL expression for the candidate rules of a row's ``host`` and ``path``, as structs that sort by precedence."""
    shapes = rules.selectExpr(
        r"size(split(host, '\\.'))", "length(path)", "verdict"
    ).distinct()
    shapes = shapes.take(MAX_RULE_SHAPES + 1)
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"the rules have more than {MAX_RULE_SHAPES} combinations of host depth and path length"
        )
    if any(shape.verdict not in VERDICTS for shape in shapes):
        raise ValueError("a rule's verdict must be 'allow' or 'block'")
    host_expr = "substring_index(host, '.', -shape.labels)"
    rule_expr = f"concat({host_expr}, left(path, shape.length))"
    return f"""transform({_struct_array(shapes, "labels int, length int, verdict string")}, shape -> named_struct(
        'length', length({rule_expr}), 'host_length', length({host_expr}), 'verdict', shape.verdict, 'rule', {rule_expr}))"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest match takes precedence, with ties broken by the longer host and then in
    favor of 'block'. Unmatched URLs get the ``default`` verdict. A URL that is null or lacks '://' has an empty host
    and path. Rules without a host or verdict are ignored, rules without a path match every path, and a missing leading
    slash is added to rule paths.
    """
    if default not in VERDICTS:
        raise ValueError("the default verdict must be 'allow' or 'block'")
    rules = rules.where("host <> '' AND verdict IS NOT NULL").selectExpr(
        "verdict",
        f"{ascii_lower('host')} AS host",
        "regexp_replace(coalesce(path, ''), '^(?=[^/])', '/') AS path",
    )
    urls = pages.selectExpr(
        "page_id",
        "regexp_extract(coalesce(url, ''), '://([^/?#]*)') AS host",
        "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)') AS path",
    ).selectExpr("page_id", f"{ascii_lower('host')} AS host", "path")

    candidates_expr = _candidate_rules(rules)
    key_expr = "concat(possible.verdict, possible.rule)"
    cascade = BloomCascade.build(
        rules.selectExpr("concat(verdict, host, path) AS key"),
        urls.selectExpr(
            f"explode(transform({candidates_expr}, possible -> {key_expr})) AS key"
        ),
    )
    best_match_expr = f"array_max(filter({candidates_expr}, possible -> {cascade.contains(key_expr)})) AS best"
    verdict_expr = f"coalesce(best.verdict, '{default}') AS verdict"
    return urls.selectExpr("*", best_match_expr).selectExpr(
        *urls.columns, "best.rule", verdict_expr
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default rules to the pages table and return each URL's verdict and matching rule."""
    return apply_url_rules(load(spark, data_dir, "pages"), create_rule_table(spark))
