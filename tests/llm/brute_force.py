"""Brute-force reference implementations of the corpus operators."""

import hashlib
import html
import itertools
import math
import re
from collections import Counter

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(text, items, ngram_size=13) -> tuple[int, int, list[str], bool]:
    def split_words(value):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), value or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for i in range(max(len(item_words) - ngram_size + 1, 1) if item_words else 0):
            ngram_index.setdefault(item_words[i : i + ngram_size], set()).add(item_id)
    for length in set(map(len, ngram_index)):
        for i in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[i : i + length]):
                matched_positions |= set(range(i, i + length))
                matched_ids |= item_ids - {None}
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids)),
        0 < len(words) <= 20 * len(matched_positions),
    )


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def remove_repeated_lines(texts, max_edits: int, min_chars: int) -> list[str]:
    def is_duplicate(line, other):
        max_distance = max_edits if min(len(line), len(other)) >= min_chars else 0
        return (
            abs(len(line) - len(other)) <= max_distance
            and levenshtein(line, other) <= max_distance
        )

    seen, results = set(), []
    for text in texts:
        output_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            if not stripped or not any(
                is_duplicate(stripped, other) for other in seen - {""}
            ):
                output_lines.append(line)
            seen.add(stripped)
        results.append("\n".join(output_lines))
    return results


def jaccard_links(texts, shingle_size=5, threshold=0.8) -> dict[tuple[int, int], float]:
    def get_shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [
        (doc_id, shingles)
        for doc_id, shingles in enumerate(map(get_shingles, texts))
        if shingles
    ]
    pairs = itertools.combinations(shingle_sets, 2)
    similarities = (((i, j), len(a & b) / len(a | b)) for (i, a), (j, b) in pairs)
    return {
        pair: similarity for pair, similarity in similarities if similarity >= threshold
    }


def smallest_connected(nodes, edges) -> dict:
    label = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if label[a] != label[b]]:
        for a, b in pending_edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def nearest(vectors: np.ndarray, query_idx: int, k=20) -> list[int]:
    scores = (vectors.astype(float) * vectors[query_idx].astype(float)).sum(axis=1)
    return [int(i) for i in np.argsort(-scores, kind="stable") if i != query_idx][:k]


def base_spans(text) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(value):
        doubled = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(d, 10)) for d in doubled) % 10 == 0
        )

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_article(page: str) -> str:
    """Extract the text blocks from an HTML page with a single, text-only `<article>` element."""
    blocks = re.split(
        "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def tokenize(text) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def rank_bm25(documents, queries, top_k=20, k1=12, b=25) -> set[tuple]:
    doc_term_counts = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in documents
        if tokenize(text)
    ]
    num_docs = len(doc_term_counts)
    total_tokens = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)

    def score(counts, terms):
        length_norm = 100 - b + b * counts.total() * num_docs // total_tokens
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms
            if term in counts
        )

    rows = set()
    for query_id, terms in ((query_id, tokenize(text)) for query_id, text in queries):
        scored = sorted(
            (-score(counts, terms), doc_id)
            for doc_id, counts in doc_term_counts
            if doc_id is not None
        )
        rows |= {
            (query_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(scored[:top_k], 1)
            if s
        }
    return rows


def token_links(a_tokens, b_tokens) -> tuple[list[tuple], list[str]]:
    """Align two lists of (ID, bytes) tokens and return their overlaps and serialized groups."""

    def token_index_per_byte(tokens):
        return [i for i, (_, token_bytes) in enumerate(tokens) for _ in token_bytes]

    links, groups, start = [], [], 0
    for (a, b), overlap in itertools.groupby(
        zip(token_index_per_byte(a_tokens), token_index_per_byte(b_tokens), strict=True)
    ):
        if not links or (a != links[-1][1] and b != links[-1][2]):
            groups.append(({}, {}))
        a_id, b_id = groups[-1][0][a], groups[-1][1][b] = a_tokens[a][0], b_tokens[b][0]
        links.append(
            (
                len(groups) - 1,
                a,
                b,
                a_id,
                b_id,
                start,
                start := start + len(list(overlap)),
            )
        )
    return links, [
        "|".join(",".join(map(str, side.values())) for side in group)
        for group in groups
    ]


def alignments(tokenized_docs) -> list[tuple]:
    aligned = [token_links(*token_lists) for token_lists in tokenized_docs]
    counts = Counter(
        pair for links, _ in aligned for pair in {link[3:5] for link in links}
    )
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    return [
        (
            *map(len, (*token_lists, groups, links)),
            sum(counts[link[3:5]] == max_counts[link[3]] for link in links),
            sum(counts[link[3:5]] for link in links),
            ";".join(groups),
        )
        for token_lists, (links, groups) in zip(tokenized_docs, aligned)
    ]


def embedding_components(rows, threshold=0.93) -> list[tuple]:
    """Find connected components by cosine similarity in (unique ID, valid vector, label) rows."""
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= threshold) & (labels[:, None] == labels)
    component_ids = ids
    while (
        (updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        < component_ids
    ).any():
        component_ids = updated_ids
    return sorted(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


def attention_score(network, passages) -> tuple[float, list[float]]:
    """Compute one bag's probability and attention weights using scalar arithmetic."""

    def dot(left, right):
        return math.fsum(float(a) * float(b) for a, b in zip(left, right, strict=True))

    def sigmoid(value):
        return 1 / (1 + math.exp(-value))

    def unnormalized_weight(hidden):
        units = zip(network.content.T, network.gate.T)
        gated = [
            math.tanh(dot(hidden, content)) * sigmoid(dot(hidden, gate))
            for content, gate in units
        ]
        return math.exp(dot(gated, network.attention))

    encoder = list(zip(network.encoder.T, network.encoder_bias))
    encoded = [
        [math.tanh(dot(passage, unit) + bias) for unit, bias in encoder]
        for passage in passages
    ]
    weights = [unnormalized_weight(hidden) for hidden in encoded]
    attention = [weight / sum(weights) for weight in weights]
    pooled = [dot(attention, unit) for unit in zip(*encoded)]
    return sigmoid(dot(pooled, network.output) + network.output_bias[0]), attention


def boosted_probability(trees, row) -> float:
    margin = 0.0
    for tree in trees:
        node, num_internal_nodes = 0, len(tree["cuts"])
        while node < num_internal_nodes:
            node = 2 * node + (
                2 if row[tree["features"][node]] > tree["cuts"][node] else 1
            )
        margin += tree["leaves"][node - num_internal_nodes]
    return 1 / (1 + math.exp(-margin))
