"""Brute-force reference implementations of the corpus queries in pure Python."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby
from operator import eq, itemgetter

from tests.llm.corpora import sha256
from tests.support import find_connected_components

Rows = Sequence[tuple[int, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        start + k
        for start, window in enumerate(windows(tokens, 3))
        if counts[window] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_repeated_passages(docs: Rows, length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        data[start : start + length]
        for _, data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        deduped = bytes(byte for byte, masked in zip(data, mask) if not masked)
        results.append(
            (
                doc_id,
                len(data),
                sum(mask),
                sum(masked for masked, _ in groupby(mask)),
                sha256(deduped),
            )
        )
    return results


def find_repeated_word_positions(
    texts: Sequence[str | None], length: int
) -> list[set[int]]:
    """Return each text's word positions covered by an n-gram that occurs more than once in the corpus."""
    ngrams_by_text = [windows(words(text), length) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(length)
        }
        for ngrams in ngrams_by_text
    ]


def similar_groups(docs: Rows, width: int, threshold: str) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in docs:
        tokens = words(lower(text))
        shingle_sets[doc_id] = (
            set(windows(tokens, min(width, len(tokens)))) if tokens else set()
        )
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and denominator * overlap >= numerator * (len(left) + len(right) - overlap)
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def tokenize_for_decontamination(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def compute_benchmark_overlap(docs: Rows, items: Rows, width: int = 13) -> list[tuple]:
    inverted_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize_for_decontamination(text)
        for window in windows(tokens, min(width, len(tokens))) if tokens else []:
            inverted_index[window].add(item_id)
    results = []
    for doc_id, text in docs:
        tokens = tokenize_for_decontamination(text)
        matched = set()
        item_ids = set()
        for length in set(map(len, inverted_index)):
            for start, window in enumerate(windows(tokens, length)):
                if window in inverted_index:
                    matched.update(range(start, start + length))
                    item_ids |= inverted_index[window] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched),
                len(item_ids),
                digest,
                bool(matched) and 20 * len(matched) >= len(tokens),
            )
        )
    return results


def find_periodic_runs(items: Sequence, min_length: int) -> list[tuple[int, int, int]]:
    """Return (start, length, period) runs sorted by start and period, trying every period in ascending order."""
    periods = {}
    for period in range(1, len(items) // 2 + 1):
        start = 0
        for is_match, group in groupby(map(eq, items, items[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_length, 2 * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=itemgetter(0, 2)
    )


def build_periodic_run_report(tokens: list[str]) -> tuple:
    runs = find_periodic_runs(tokens, 12)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    deduped = " ".join(
        word for pos, word in enumerate(tokens) if pos not in dropped_positions
    )
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        len(runs),
        *longest_stats,
        sha256(serialized_runs),
        sha256(deduped),
        len(tokens),
        len(dropped_positions),
    )


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: _is_valid_card_number(_extract_digits(match[0])),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match[0])) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def summarize_base_spans(text: str | None, rules: dict, sort_by_start: bool) -> tuple:
    """Return the span count for each kind and a digest of the span list."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    spans = sorted(spans, key=lambda span: span[1]) if sort_by_start else spans
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in rules), sha256(
        ",".join(":".join(map(str, span)) for span in spans)
    )
