"""URL filtering against large allow/block rule sets, with few regex evaluations per URL.

Each rule lists the whole tokens (alphanumeric runs) that a matching URL must contain. Rules are
indexed by their rarest token in the corpus, and a URL's tokens are used to look up candidates.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
)

from siltless.llm.batches import map_slices, to_struct_array
from siltless.llm.expressions import text_or_empty, with_struct_fields
from siltless.runtime import limits

ALLOW, BLOCK = "allow", "block"

_TOKEN = re.compile("[a-z0-9]+")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SEPARATOR = r"(?:\A|[^a-z0-9]|\Z)"

# Capture groups: host, path, query.
_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class Rule:
    """A ``regex`` over host, path and query. The match with the highest ``priority`` applies."""

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    priority: tuple[int, int]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"The verdict of {self.name} must be {ALLOW} or {BLOCK}")


def site_rule(verdict: str, site: str) -> Rule:
    """Build a rule from ``host/path`` that matches the path prefix on the host and its subdomains.

    Site rules take precedence over all pattern rules, and longer sites over shorter ones.
    """
    host, slash, rest = site.partition("/")
    host = host.translate(_LOWER_CASE)
    path = slash + rest
    regex = rf"\A(?:[^/?]*\.)?{re.escape(host)}(?![^/?]){re.escape(path)}"
    return Rule(site, verdict, regex, _whole_tokens(f"^{host}^{path}"), (1, len(site)))


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """Build an unanchored, case-insensitive wildcard rule. Longer patterns take precedence.

    ``*`` matches any text, and ``^`` matches either end of the URL or a non-alphanumeric character.
    Matching is linear in the URL length, regardless of the number of wildcards.
    """
    normalized = pattern.translate(_LOWER_CASE).strip("*")
    parts = [
        _SEPARATOR.join(map(re.escape, part.split("^")))
        for part in normalized.split("*")
    ]
    # Lookaheads prevent backtracking; a part's earliest match leaves the most room for later parts.
    regex = "".join(f"(?=(?P<p{n}>.*?{part}))(?P=p{n})" for n, part in enumerate(parts))
    return Rule(
        pattern,
        verdict,
        rf"(?ais)\A{regex}",
        _whole_tokens(normalized),
        (0, len(pattern)),
    )


def _whole_tokens(pattern: str) -> tuple[str, ...]:
    """Return the tokens that are not adjacent to a wildcard or an unanchored end of the pattern."""
    padded = f"*{pattern.translate(_LOWER_CASE)}*"
    matches = _TOKEN.finditer(padded)
    return tuple(
        m[0] for m in matches if "*" not in (padded[m.start() - 1], padded[m.end()])
    )


# Patterns for gambling, pharmacy spam, pornography, link farms, trackers and software downloads.
UNWANTED_PATTERNS = (
    "^casino^",
    "^casinos^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^jackpot^",
    "^pills^",
    "^viagra^",
    "^cialis^",
    "^porn^",
    "^xxx^",
    "^adult^",
    "^escort^",
    "^spam^",
    "^link^farm^",
    "^warez^",
    "^ads^",
    "^adserver^",
    "^popunder^",
    ".exe^",
    ".apk^",
    ".torrent^",
)


class RuleIndex:
    """An inverted index of rules by rarest token. Rules without tokens are always candidates."""

    def __init__(self, rules: Sequence[Rule], frequencies: Mapping[str, int]) -> None:
        # At equal priority, block rules take precedence over allow rules.
        self._rules = sorted(
            rules, key=lambda r: (r.priority, r.verdict, r.name), reverse=True
        )
        self._compiled: dict[int, re.Pattern] = {}
        self._filed: dict[str, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(self._rules):
            rarest_token = min(
                rule.tokens, key=lambda token: frequencies.get(token, 0), default=""
            )
            self._filed[rarest_token].append(rule_id)

    def candidates(self, url: str) -> Iterator[tuple[Rule, re.Pattern]]:
        """Yield candidate rules and their compiled regexes in descending priority order."""
        tokens = {"", *_TOKEN.findall(url.translate(_LOWER_CASE))}
        for rule_id in sorted(
            i for token in tokens for i in self._filed.get(token, ())
        ):
            if rule_id not in self._compiled:
                self._compiled[rule_id] = re.compile(self._rules[rule_id].regex)
            yield self._rules[rule_id], self._compiled[rule_id]

    def decide(self, url: str) -> Rule | None:
        matching_rules = (
            rule for rule, regex in self.candidates(url) if regex.search(url)
        )
        return next(matching_rules, None)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, highest-priority matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. All rows are preserved.

    URLs are scanned twice, to count rule tokens and to classify, and are never shuffled. The rules
    are sent to every task, so a ``ValueError`` is raised if they exceed the broadcast limit.
    """
    max_bytes = limits.BROADCAST_BYTES.get(pages.sparkSession)
    if sum(len(rule.regex) + 2 * len(rule.name) for rule in rules) > max_bytes:
        raise ValueError(f"The rules exceed {limits.BROADCAST_BYTES.setting}")
    host, path, query = (
        regexp_extract(text_or_empty(url_col), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = _lower_ascii(host)
    normalized_url = concat(host, path, query)
    index = RuleIndex(rules, _token_frequencies(pages, normalized_url, rules))

    def classify_batch(urls: pa.Array) -> pa.Array:
        matched_rules = list(map(index.decide, urls.to_pylist()))
        return to_struct_array(
            rule=pa.array([rule and rule.name for rule in matched_rules], pa.string()),
            verdict=pa.array(
                [rule.verdict if rule else default for rule in matched_rules]
            ),
        )

    result = map_slices(
        normalized_url, "rule string, verdict string", lambda: classify_batch
    )
    result_cols = [result[name].alias(name) for name in ("rule", "verdict")]
    return with_struct_fields(
        pages, struct(host.alias("host"), path.alias("path"), *result_cols)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _token_frequencies(
    pages: DataFrame, url: Column, rules: Sequence[Rule]
) -> dict[str, int]:
    rule_tokens = sorted({token for rule in rules for token in rule.tokens})
    rule_tokens_df = pages.sparkSession.createDataFrame(
        pa.table({"token": pa.array(rule_tokens, pa.string())})
    )
    url_tokens = regexp_extract_all(_lower_ascii(url), lit(_TOKEN.pattern), 0)
    matched_df = pages.select(explode(url_tokens).alias("token")).join(
        broadcast(rule_tokens_df), "token", "semi"
    )
    return dict(matched_df.groupBy("token").count().collect())
