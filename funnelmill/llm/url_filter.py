"""URL filtering with allow/block glob rules, evaluated together by a single bit-parallel automaton.

Rules are matched against the *canonical URL*: the host, with A to Z lower-cased, followed by the path.
In a glob, ``?`` matches one character and ``*`` matches any sequence. Neither matches ``/``, so both stay within
the host or a path segment. ``**`` matches any sequence, including ``/``, and a backslash escapes the next character.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    ifnull,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
)

ALLOW, BLOCK = "allow", "block"

# Maximum number of 64-bit state words a task updates at once, across all URLs in a batch.
_MAX_BATCH_STATE_WORDS = 2**18

_GLOB_TOKEN_PATTERN = re.compile(r"\*\*|\\?.", re.DOTALL)


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns ``verdict`` to URLs that fully match any of its ``globs``."""

    name: str
    verdict: str
    globs: tuple[str, ...]

    @classmethod
    def glob(cls, verdict: str, glob: str) -> "UrlRule":
        """Create a rule from a single glob, such as ``*casino*/**`` or ``**.exe``, using the glob as its name."""
        return cls(glob, verdict, (glob,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "") -> "UrlRule":
        """Create a rule for URLs on a host or its subdomains whose path starts with ``path``."""
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", host.encode().lower().decode() + path)
        suffixes = ("**",) if path else ("", "/**")
        return cls(
            host + path,
            verdict,
            tuple(
                prefix + escaped + suffix
                for prefix in ("", "*.")
                for suffix in suffixes
            ),
        )


class GlobAutomaton:
    """A Shift-And matcher for multiple globs, with their states packed into 64-bit words.

    Each glob has a start bit and one bit per character it must consume. A star is a self-loop on the
    preceding bit. Start bits have no transition from the previous bit, so state never leaks between globs.
    """

    def __init__(self, globs: Sequence[str]):
        tokenized_globs = [_GLOB_TOKEN_PATTERN.findall(glob) for glob in globs]
        alphabet = sorted(
            {"/"} | {token[-1] for glob in tokenized_globs for token in glob}
        )
        self._alphabet = np.array([ord(character) for character in alphabet], np.uint32)
        # One row of masks per alphabet character, plus a final row for all other characters.
        char_to_row = {character: row for row, character in enumerate(alphabet)}
        non_slash_mask = np.arange(len(alphabet) + 1) != char_to_row["/"]
        num_words = sum(len(glob) + 1 for glob in tokenized_globs) // 64 + 1
        self._enters, self._loops = np.zeros(
            (2, len(alphabet) + 1, num_words), np.uint64
        )
        self._starts = np.zeros(num_words, np.uint64)

        bit, accept_bits = -1, []
        for glob in tokenized_globs:
            bit += 1
            self._starts[bit // 64] |= 1 << bit % 64
            for token in glob:
                if token in ("*", "**"):
                    self._loops[
                        non_slash_mask if token == "*" else slice(None), bit // 64
                    ] |= (1 << bit % 64)
                else:
                    bit += 1
                    self._enters[
                        non_slash_mask if token == "?" else char_to_row[token[-1]],
                        bit // 64,
                    ] |= (
                        1 << bit % 64
                    )
            accept_bits.append(bit)
        self._last_bits = np.array(accept_bits, np.uint64)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        match_indices = np.empty(len(texts), np.int64)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(_MAX_BATCH_STATE_WORDS // len(self._starts), 1)
        for batch_start in range(0, len(texts), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            states = self._final_states([texts[row] for row in rows])
            accepted = (
                states[:, self._last_bits // 64] >> self._last_bits % 64
            ) & 1 == 1
            match_indices[rows] = np.hstack(
                [accepted, np.ones((len(rows), 1), bool)]
            ).argmax(axis=1)
        return match_indices

    def _final_states(self, texts_longest_first: list[str]) -> np.ndarray:
        lengths = np.array([len(text) for text in texts_longest_first])
        offsets = np.cumsum(lengths) - lengths
        code_points = np.frombuffer(
            "".join(texts_longest_first).encode("utf-32-le"), np.uint32
        )
        mask_rows = np.searchsorted(self._alphabet, code_points)
        mask_rows[self._alphabet.take(mask_rows, mode="clip") != code_points] = len(
            self._alphabet
        )

        states = np.tile(self._starts, (len(lengths), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            rows = mask_rows[offsets[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (shifted & self._enters[rows]) | (state & self._loops[rows])
        return states


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the canonical URL's host and path. Both are empty if the URL is null or lacks ``://``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, and the path from there up to ``?`` or ``#``.
    """
    text, pattern = ifnull(url, lit("")), r"://([^/?#]*)([^?#]*)"
    host = translate(regexp_extract(text, pattern, 1), ascii_uppercase, ascii_lowercase)
    return host, regexp_extract(text, pattern, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    *,
    bare_hosts: bool = False,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` name and the ``verdict`` to every row, without a shuffle.

    The matching rule with the longest name takes precedence, with ties going to the first listed. If none matches,
    the rule is null and the verdict is ``default``. ``bare_hosts`` strips the user info, port and trailing dot from
    the host. URLs are not truncated, null URLs are treated as empty, and existing output columns are overwritten.
    """
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Each URL rule needs a name of its own.")
    ranked_globs = [
        (glob, rule)
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
        for glob in rule.globs
    ]
    automaton = GlobAutomaton([glob for glob, _ in ranked_globs])
    outcome_type = pa.struct([("rule", pa.string()), ("verdict", pa.string())])
    outcomes = pa.array(
        [*((rule.name, rule.verdict) for _, rule in ranked_globs), (None, default)],
        outcome_type,
    )

    @arrow_udf("rule string, verdict string")
    def classify_urls(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_matches(urls.to_pylist()))

    host, path = parse_host_and_path(url_column)
    if bare_hosts:
        host = regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    decision = classify_urls(concat(host, path))
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )
