"""Naive reference implementations of the corpus queries, on lists of ``(id, text)``."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id, folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == 0


def ngrams(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def archive_pages(pages):
    first_id_by_html = {}
    for page_id, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        html = html or ""
        original_id = (
            first_id_by_html.setdefault(html, page_id)
            if len(html.encode()) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(html.encode()), sha256(html), *record_fields


def benchmark_overlap(docs, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if text_words := tokenize(text):
            for ngram in ngrams(text_words, min(len(text_words), 13)):
                item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        text_words, hit_positions, matched_ids = tokenize(text), set(), set()
        for width in widths:
            for start, ngram in enumerate(ngrams(text_words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(
            text_words
        )
        yield doc_id, len(text_words), len(hit_positions), len(sorted_ids), sha256(
            ",".join(sorted_ids)
        ), is_contaminated


def tokens(text):
    return [*words(lower(text)), "\n"]


def unigram_scores(docs):
    counts = Counter(
        token
        for doc_id, text in docs
        if not held_out(doc_id, 10)
        for token in tokens(text)
    )
    total = counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        yield doc_id, held_out(doc_id, 10), len(token_counts), sum(
            c > 0 for c in token_counts
        ), total, score


def shingles(text, width):
    doc_words = words(lower(text))
    return set(ngrams(doc_words, min(width, len(doc_words)))) if doc_words else set()


def links(docs, width, threshold):
    """Yield row index pairs that share a shingle and meet the exact Jaccard similarity threshold."""
    shingle_sets = [shingles(text, width) for _, text in docs]
    inverted_index = defaultdict(list)
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for row, doc_shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other for shingle in doc_shingles for other in inverted_index[shingle]
        )
        for other, n_shared in overlaps.items():
            if denominator * n_shared >= numerator * (
                len(doc_shingles) + len(shingle_sets[other]) - n_shared
            ):
                yield other, row
        for shingle in doc_shingles:
            inverted_index[shingle].append(row)


def components(docs, width, threshold):
    groups = [{row} for row in range(len(docs))]
    for left, right in links(docs, width, threshold):
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            for row in merged:
                groups[row] = merged
    for (doc_id, text), group in zip(docs, groups):
        component_id = min({docs[row][0] for row in group} - {None}, default=None)
        yield doc_id, len(shingles(text, width)), component_id


def secret_findings(docs):
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assignment_pattern += "([A-Za-z0-9+/_.=-]+)"
    detectors = {
        "assign": (re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    for doc_id, text in docs:
        findings = sorted(
            (match.start(), priority, kind, match.end())
            for priority, (kind, (pattern, group, min_length)) in enumerate(
                detectors.items()
            )
            for match in pattern.finditer(text or "")
            if len(match[group]) >= min_length
        )
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
        yield doc_id, *(
            sum(finding[2] == kind for finding in findings) for kind in detectors
        ), sha256(spans)


def url_rules(pages):
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/"]
    for page_id, url in pages:
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = lower(host), slash + rest
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith("." + rule[: rule.index("/")])
            and path.startswith(rule[rule.index("/") :])
        ]
        yield page_id, host, path, max(matching_rules, key=len, default=None)


def quality_signals(docs):
    for doc_id, text in docs:
        doc_words = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        ngram_counts = Counter(ngrams(doc_words, 5))
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams(doc_words, 5))
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        yield (
            doc_id,
            len(doc_words),
            sum(map(len, doc_words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(doc_words) < 10 or 100 * len(repeated_positions) > 20 * len(doc_words),
        )


def token_pieces(docs, tokenizer, max_tokens=2048):
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece = token_ids[start : start + max_tokens]
            checksum = zlib.crc32(
                b"".join(token_id.to_bytes(4, "little") for token_id in piece)
            )
            yield doc_id, piece_index, start, len(piece), checksum


def find_pii(text):
    """Find email addresses, IPv4 addresses, card numbers and phone numbers in basic formats only."""
    pattern = (
        r"\b[\w.]{1,64}@[\w.]+\w|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}"
    )
    return set(re.findall(pattern, text or ""))


class SuffixTree:
    """Reference probabilistic suffix tree that stores contexts as tuples of words."""

    def __init__(self, texts, weights, max_length, min_count, min_divergence):
        self.max_length = max_length
        self.counts = defaultdict(Counter)
        self.weight = {}
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:]][token] += 1
        for context in sorted(self.counts, key=len)[1:]:
            if self.counts[context].total() >= min_count:
                gain, weight = max(
                    (self.gain(context, weight), weight) for weight in weights
                )
                self.weight[context] = weight * (gain >= min_divergence)

    def steps(self, text):
        padded_tokens = ("\n", *tokens(text))
        return [
            (padded_tokens[max(i - self.max_length, 0) : i], padded_tokens[i])
            for i in range(1, len(padded_tokens))
        ]

    def gain(self, context, weight):
        self.weight[context] = weight
        return sum(
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )

    def chance(self, context, token, n_left_out=0):
        counts = self.counts[context]
        count = counts[token] - n_left_out
        total = counts.total() - n_left_out
        if not context:
            return (count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        backoff_prob = self.chance(context[1:], token, n_left_out)
        weight = self.weight.get(context)
        if not weight:
            return backoff_prob
        n_distinct = len(counts) - (n_left_out and not count)
        smoothed_prob = (max(count - 0.9, 0) + 0.9 * n_distinct * backoff_prob) / total
        return weight * smoothed_prob + (1 - weight) * backoff_prob

    def score(self, text):
        return sum(
            math.log10(self.chance(*transition)) for transition in self.steps(text)
        )
