"""Brute-force reference implementations of the operators, written for clarity rather than scale."""

import hashlib
import re
import string
from collections import Counter
from functools import cache
from itertools import combinations


def top_k_inner_products(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (
                max(
                    -(2**63), min(2**63 - 1, sum(x * y for x, y in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def remove_common_lines(rows, max_share, min_pages):
    pages_per_host = Counter(host for _, _, host in rows)
    doc_frequencies = Counter(
        (host, line)
        for _, text, host in rows
        for line in {line.strip() for line in (text or "").split("\n")}
    )

    def should_keep(host, line):
        count = doc_frequencies[host, line.strip()]
        return (
            not line.strip()
            or count < min_pages
            or count / pages_per_host[host] <= max_share
        )

    return Counter(
        (
            doc_id,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(host, line)),
        )
        for doc_id, text, host in rows
    )


@cache
def _five_word_shingles(text):
    words = (
        re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
        .encode()
        .lower()
        .split()
    )
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def find_contained_items(text, items, threshold):
    text_shingles = _five_word_shingles(text)
    item_shingles = [
        (item_id, _five_word_shingles(item)) for item_id, item in set(items)
    ]
    scores = [
        (item_id, len(shingles & text_shingles) / len(shingles))
        for item_id, shingles in item_shingles
        if shingles
    ]
    return sorted(
        (item_id, containment)
        for item_id, containment in scores
        if containment >= threshold
    )


def similarity_classes(rows, width):
    def make_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(min(len(words), max(1, len(words) - width + 1)))
        return {tuple(words[start : start + width]) for start in starts}

    doc_shingles = [(doc_id, make_shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(doc_shingles, 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and None not in (id_a, id_b)
            and 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap)
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, shingles in doc_shingles
    )


def remove_repeated_spans(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_ids.setdefault(text[start : start + width], doc_id)
    results = Counter()
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + width]] < doc_id
            ):
                duplicate_mask[start : start + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id, len(text), spans, deduplicated] += 1
    return results


def conversation_digests(rows):
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected[conv_id] = (len(turns), digests[0], len(loss_text), digests[1])
    return expected
