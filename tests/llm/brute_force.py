"""Brute-force reference implementations of the corpus operators, sharing no code with the production versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(doc_id, num_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def word_ngrams(words, ngram_size):
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def find_connected_components(nodes, edges):
    neighbours, component_ids = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for root in sorted({*nodes, *neighbours}):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def embedding_links(rows, threshold=0.9):
    """Return the expected embedding deduplication output, assuming valid vectors of equal dimension."""
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = vectors @ vectors.T >= threshold
    component_ids = find_connected_components(
        ids, [(ids[i], ids[j]) for i, j in zip(*np.nonzero(is_similar))]
    )
    return [
        (id_, int(count) - 1, component_ids[id_], component_ids[id_] == id_)
        for id_, count in zip(ids, is_similar.sum(axis=1))
    ]


def repeated_passages(rows, ngram_size=13):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(WORD.findall(text or ""), ngram_size):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed_positions = WORD.findall(text or ""), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def unigram_scores(training_texts, rows):
    def tokenize(text):
        return [*WORD.findall(lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts.get(token, 0) for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )


def benchmark_overlap(items, rows, ngram_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := ALPHANUMERIC_WORD.findall(lower(text)):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = (
            ALPHANUMERIC_WORD.findall(lower(text)),
            set(),
            set(),
        )
        for length in lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            str(item_id) for item_id in matched_item_ids - {None}
        )


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def deduplicate_lines(rows, max_edits=2, min_near_length=20, distance=levenshtein):
    seen_by_length = defaultdict(set)

    def get_allowed_edits(longer_length):
        return (
            max_edits
            if longer_length >= min_near_length
            else min(max_edits, 1) if longer_length >= 10 else 0
        )

    def classify_line(line):
        if not line:
            return "kept"
        if line in seen_by_length[len(line)]:
            return "exact"
        lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
        candidates = (
            candidate for length in lengths for candidate in seen_by_length[length]
        )
        is_near_duplicate = any(
            distance(line, candidate)
            <= get_allowed_edits(max(len(line), len(candidate)))
            for candidate in candidates
        )
        seen_by_length[len(line)].add(line)
        return "near" if is_near_duplicate else "kept"

    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        labels = [classify_line(line.strip(" \t\r")) for line in lines]
        deduplicated_text = "\n".join(
            line for line, label in zip(lines, labels) if label == "kept"
        )
        yield doc_id, deduplicated_text, len(lines), labels.count(
            "exact"
        ), labels.count("near")


def simhash(text, shingle_size=3):
    words = WORD.findall(lower(text))
    shingles = word_ngrams(words, min(shingle_size, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_components(fingerprints, max_distance=2):
    pairs = (
        (a, b)
        for a, bits_a in fingerprints
        for b, bits_b in fingerprints
        if (bits_a ^ bits_b).bit_count() <= max_distance
    )
    return find_connected_components([], pairs)
