"""Brute-force reference implementations of the operators. Documents are ``(doc_id, text)`` pairs sorted by id."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import chain

from tokenizers import Tokenizer

from tests.llm.support import jaccard, split_into_words


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def span_positions(spans):
    return {position for start, end in spans for position in range(start, end)}


def dedup_similar_lines(documents, threshold):
    seen = set()
    for doc_id, text in documents:
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            words = frozenset(split_into_words(line))
            if not words or not any(
                jaccard(words, other) >= threshold for other in seen
            ):
                kept_lines.append(line)
            seen.add(words)
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def find_secret_spans(text, rules):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def dedup_repeated_bytes(documents, width):
    seen = set()
    for doc_id, text in documents:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = tuple(run.span() for run in re.finditer(b"\1+", removed_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def compute_mix_targets(sizes, budget):
    """Return each source's target size, using cyclic weights of 3, 1, 2 and at most two copies per document."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, budget * sum(sizes.values())
    while unassigned := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, unassigned))
            for source in unassigned
        }
        capped = {
            source: 2 * sizes[source]
            for source in unassigned
            if shares[source] > 2 * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def tokenize_for_ngrams(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def ngram_buckets(text):
    words = tokenize_for_ngrams(text)
    return [
        zlib.crc32(b" ".join(words[i : i + n])) % 10_000
        for n in (1, 2, 3)
        for i in range(len(words) - n + 1)
    ]


def importance_sample(rows, target_texts, percent):
    """Return ``(doc_id, n_features, weight, score, rank)`` for each ``(doc_id, text)`` row."""
    features = [ngram_buckets(text) for _, text in rows]
    raw_counts = Counter(chain(*features))
    target_counts = Counter(chain(*map(ngram_buckets, target_texts)))
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * raw_total / ((count + 1) * target_total)
            )
        )
        for bucket, count in raw_counts.items()
    }
    scored = []
    for (doc_id, _), buckets in zip(rows, features):
        id_hash = int(sha256(f"42:{'' if doc_id is None else doc_id}")[:8], 16)
        weight = sum(map(log_ratios.get, buckets))
        noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(buckets), weight, weight + noise, None])
    eligible = [
        row
        for row, (_, text) in zip(scored, rows)
        if len(tokenize_for_ngrams(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return scored


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_leaf(fields):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def merkle_levels(leaves):
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [sha256("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        )
    return levels


def merkle_path(levels, index):
    siblings = [
        (nodes, (index >> level) ^ 1) for level, nodes in enumerate(levels[:-1])
    ]
    return tuple(("".join(nodes[i : i + 1]), i % 2 == 0) for nodes, i in siblings)


def merkle_proofs(rows):
    """Return the root hash and a proof for each row.

    Rows are ``(doc_id, source, lang, n_chars, text)`` and proofs are ``(doc_id, leaf, subroot, path)``.
    """
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], merkle_leaf(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    trees = [merkle_levels([leaf for *_, leaf in group]) for group in groups]
    top_tree = merkle_levels([levels[-1][0] for levels in trees])
    return top_tree[-1][0], [
        (
            doc_id,
            leaf,
            levels[-1][0],
            merkle_path(levels, leaf_index) + merkle_path(top_tree, group_index),
        )
        for group_index, (group, levels) in enumerate(zip(groups, trees))
        for leaf_index, (_, doc_id, leaf) in enumerate(group)
    ]
