"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match[0])) <= 19
        and is_luhn_valid(match[0]),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match[0])) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def spans(text, patterns):
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def span_report(text, patterns):
    matched_spans = spans(text, patterns)
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matched_spans)
    return (
        *(sum(span[0] == kind for span in matched_spans) for kind in patterns),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def rule_counts(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * len(repeated_indices) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        failed,
    )


def shingles(text, width):
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def groups(texts, width, threshold):
    """Map each ID in ``texts`` to the smallest ID in its connected component of near-duplicates."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(
            [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
        )
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        >= Fraction(str(threshold))
        * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return connected_components(texts, edges)


def connected_components(nodes, edges):
    neighbours, labels = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def allocate_token_budget(sizes, weights, budget, epochs=3):
    capped = set()
    while True:
        remaining = budget - sum(epochs * sizes[name] for name in capped)
        total_weight = sum(weights[name] for name in sizes.keys() - capped)
        targets = {
            name: (
                epochs * sizes[name]
                if name in capped
                else remaining * weights[name] / total_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > epochs * sizes[name]}
        ):
            return targets
        capped |= over_cap


def count_wordpieces(word, vocabulary):
    """Count WordPiece tokens using greedy longest-match-first, or return 0 if the word cannot be tokenized."""
    remaining, count = " " + word, 0
    while remaining:
        length = next(
            (
                length
                for length in range(len(remaining), 0, -1)
                if remaining[:length] in vocabulary
            ),
            0,
        )
        if not length:
            return 0
        remaining, count = remaining[length:], count + 1
    return count
