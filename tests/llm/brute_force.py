"""Brute-force reference implementations of the exact operators."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import groupby

import numpy as np
import tiktoken
import xxhash

from liftcast.llm.byte_bpe import SPLIT_PATTERN
from liftcast.llm.pii import BootstrapConfig
from liftcast.llm.pii_patterns import PII_FORMATS, mentions, plain
from liftcast.llm.vocabularies import vocabulary_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def remove_repeated_substrings(
    texts: Mapping[int, str | None], length: int = 50
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte spans and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removed_mask = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ], remaining_bytes
    return results


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + shingle_words]
        for start in range(len(words) - shingle_words + 1)
    ] or [words]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
            if shingle
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_hamming_components(
    fingerprints: Mapping[int, int], radius: int = 3
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    neighbor_lists = (
        ids[np.bitwise_count(values ^ value) <= radius].tolist() for value in values
    )
    return find_connected_components(
        fingerprints,
        (
            (src, dst)
            for src, neighbors in zip(fingerprints, neighbor_lists)
            for dst in neighbors
        ),
    )


def find_cosine_components(
    rows: list[tuple], threshold: float = 0.93
) -> dict[int, tuple[int, int]]:
    """Return the degree and connected component of each ID, given ``(id, vector, label)`` rows."""
    valid_rows = [
        ((label, len(vector)), vec_id, vector)
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    ]
    edges = set()
    for _, members in groupby(sorted(valid_rows), key=lambda row: row[0]):
        _, ids, vectors = zip(*members)
        vectors = np.array(vectors, np.float32).astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        similar_pairs = np.argwhere(
            vectors @ vectors.T / np.outer(norms, norms) >= threshold
        )
        edges |= {(ids[i], ids[j]) for i, j in similar_pairs if ids[i] != ids[j]}
    degrees = Counter(src for src, _ in edges)
    return {
        node: (degrees[node], root)
        for node, root in find_connected_components(
            [row[0] for row in rows], edges
        ).items()
    }


def compute_base_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words covered by repeated 8-grams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def format_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number: str) -> bool:
        products = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, products)) % 10 == 0

    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in formats
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first(value: object) -> tuple:
    return (value is not None, value.encode() if isinstance(value, str) else value)


def remove_repeated_word_spans(
    texts: Mapping[int, str | None], length: int = 20
) -> dict[int, tuple[int, list[tuple], str]]:
    """Return the word count, the removed word spans and the remaining text for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = WORD_PATTERN.findall(texts[doc_id] or "")
        removed_mask = bytearray(len(words))
        for start in range(len(words) - length + 1):
            window = " ".join(words[start : start + length])
            if window in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        remaining_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        results[doc_id] = (
            len(words),
            [match.span() for match in re.finditer(b"\1+", removed_mask)],
            remaining_text,
        )
    return results


def merkle_leaf(row: Mapping) -> str:
    values = (row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_proofs(
    nodes: list[str], arity: int = 3
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = build_merkle_proofs(
        [sha256(*group) for group in groups], arity
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def compute_root_from_proof(digest: str, proof: Iterable[tuple[str, str]]) -> str:
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def build_merkle_entries(rows: list[Mapping]) -> list[tuple]:
    """Return the document ID, leaf hash, subtree root, Merkle root and inclusion proof for each row."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            *map(nulls_first, (row["source"], row["doc_id"])),
            merkle_leaf(row),
        ),
    ):
        rows_by_source[row["source"]].append(row)
    subtrees = [
        build_merkle_proofs(list(map(merkle_leaf, source_rows)))
        for source_rows in rows_by_source.values()
    ]
    root, subroot_proofs = build_merkle_proofs([subroot for subroot, _ in subtrees])
    return [
        (row["doc_id"], merkle_leaf(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source.values(), subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def build_trie_nodes(conversations: Mapping[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one tuple per node of the conversation prefix trie.

    Each holds the minimum conversation ID, the depth, the parent's minimum ID, the conversation, child and leaf
    counts, the bytes saved, and a digest of the IDs of the conversations that end at the node.
    """
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_bytes = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts.update(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    return sorted(
        (
            *(ids[0], len(prefix), ids_by_prefix[prefix[:-1]][0] if prefix else None),
            *(len(ids), child_counts[prefix], leaf_counts[prefix], saved_bytes[prefix]),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(prefix)
                )
            ),
        )
        for prefix, ids in ids_by_prefix.items()
    )


def compute_chat_digest(turns: list[tuple[str, str]]) -> tuple[int, str, int, str]:
    """Return the count and digest of the turns, and the length and digest of the assistant's text."""
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(*(f"{role}\n{text}\n" for role, text in turns)),
        len(assistant_text),
        sha256(assistant_text),
    )


def compute_pattern_confidences(
    texts: list[str], config: BootstrapConfig
) -> dict[tuple[bool, str], float]:
    """Return the confidence of each trusted pattern, computed as a weighted mean over all occurrences of its words."""
    all_mentions = [mention for text in texts for mention in mentions(text.encode())]
    ngram_counts = Counter()
    instances_by_pattern = {}
    for words in (plain(text.encode()).decode().split() for text in texts):
        ngram_counts.update([*words, *map(" ".join, zip(words, words[1:]))])
    for kind, _, _, instance, patterns in all_mentions:
        for is_prefix, words in patterns:
            instances_by_pattern.setdefault((is_prefix, words.decode()), []).append(
                (kind, instance)
            )
    scores = seeds = {
        instance: 1.0 for kind, _, _, instance, _ in all_mentions if kind in PII_FORMATS
    }
    trusted_patterns = {}
    for _ in range(config.iterations):
        previous_count = len(trusted_patterns)
        for (is_prefix, words), instances in instances_by_pattern.items():
            is_cue = is_prefix and words in config.cues
            prior = (config.cue_prior, 1) if is_cue else (0, config.unknown_weight)
            weighted_scores = [(prior[0], 1)] + [(0, 1)] * (
                ngram_counts[words] - len(instances)
            )
            for kind, instance in instances:
                is_unknown = instance not in scores and not (
                    is_cue and kind == "number"
                )
                weighted_scores.append(
                    prior if is_unknown else (scores.get(instance, 0), 1)
                )
            confidence = sum(score * weight for score, weight in weighted_scores) / sum(
                weight for _, weight in weighted_scores
            )
            has_support = (
                is_cue
                or len({candidate for _, candidate in instances} & set(scores))
                >= config.min_instances
            )
            if has_support and confidence >= trusted_patterns.get(
                (is_prefix, words), config.min_confidence
            ):
                trusted_patterns[is_prefix, words] = confidence
        error_probs = defaultdict(dict)
        for pattern, confidence in trusted_patterns.items():
            for _, instance in instances_by_pattern[pattern]:
                error_probs[instance][pattern] = 1 - confidence
        scores = {
            instance: 1 - math.prod(probs.values())
            for instance, probs in error_probs.items()
        } | seeds
        if len(trusted_patterns) == previous_count:
            break
    return trusted_patterns
