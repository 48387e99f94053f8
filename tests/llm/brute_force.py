"""Brute-force Python reference implementations of the operators, used to verify the Spark jobs."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import regex
import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WHITE_SPACE = " \t\n\v\f\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def without_repeats(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, duplicate_positions = words(texts[doc_id]), set()
        for start in range(len(tokens) - window_size + 1):
            if (ngram := tuple(tokens[start : start + window_size])) in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in duplicate_positions
        ]
    return deduplicated


def shingle_simhash(text: str | None, width: int = 3) -> int:
    tokens = words((text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def weighted_simhash(text: str | None) -> str:
    golden_gamma, modulus = 0x9E3779B97F4A7C15, 2**64

    def mix64(value: int) -> int:
        value %= modulus
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * multiplier % modulus
        return value

    def hash64(word: bytes) -> int:
        if len(word) > 16:
            return xxhash.xxh64_intdigest(word)
        prefix_hash = mix64(
            int.from_bytes(word[:8], "little") + len(word) * golden_gamma
        )
        return (
            mix64(prefix_hash + int.from_bytes(word[8:], "little"))
            if len(word) > 8
            else prefix_hash
        )

    tokens, votes = [word.encode() for word in words((text or "").lower())], [0] * 128
    for term, count in Counter([*zip(tokens), *pairwise(tokens)]).items():
        low = mix64(
            hash64(term[0])
            if len(term) == 1
            else mix64(hash64(term[0]) * golden_gamma + hash64(term[1]))
        )
        bits, weight = mix64(low) << 64 | low, round(
            16 * sum(min(len(w), 16) for w in term) * (1 + math.log(count))
        )
        votes = [
            vote + (weight if bits >> i & 1 else -weight)
            for i, vote in enumerate(votes)
        ]
    return (
        sum((vote > 0) << i for i, vote in enumerate(votes))
        .to_bytes(16, "little")
        .hex()
    )


def best_fit_fills(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def detect_licenses(text: str, rules) -> list[tuple[int, int, str]]:
    """Apply every rule without keyword prefiltering, and resolve overlaps by comparing all pairs of matches."""
    padded = " ".join(
        [
            "",
            *re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWER)
            ),
            "",
        ]
    )
    matches = [
        (
            set(
                range(
                    padded.count(" ", 0, match.start()),
                    padded.count(" ", 0, match.end()),
                )
            ),
            (rule.priority, -i),
            rule,
        )
        for i, rule in enumerate(rules)
        for match in regex.finditer(f" (?:{rule.pattern})(?= )", padded)
    ]

    def is_suppressed(span: set[int], rank: tuple) -> bool:
        return any(
            other > span or (other & span and not other < span and other_rank > rank)
            for other, other_rank, _ in matches
        )

    detections = [
        (span, rule)
        for span, rank, rule in matches
        if rule.is_base or not is_suppressed(span, rank)
    ]
    return sorted((min(span), max(span), rule.label) for span, rule in detections)


def components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def find_pairs_within_radius(
    hashes: dict[int, int], radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(hashes), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= radius
    ]


def remove_common_lines(
    texts: dict[int, str | None], min_chars: int = 20, min_documents: int = 3
) -> dict[int, list]:
    def normalize(line: str) -> str:
        return line.strip(WHITE_SPACE).translate(ASCII_LOWER)

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    return {
        doc_id: [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in doc_lines.items()
    }


def best_window_similarity(text: str, passage: str, width: int = 5) -> float:
    def count_matched_tokens(tokens: list[str], other: list[str]) -> Counter:
        other_shingles = {
            tuple(other[start : start + width])
            for start in range(len(other) - width + 1)
        }
        starts = [
            start
            for start in range(len(tokens))
            if tuple(tokens[start : start + width]) in other_shingles
        ]
        return Counter(
            tokens[i]
            for i in {i for start in starts for i in range(start, start + width)}
        )

    def score_window(window: list[str]) -> float:
        overlap = (
            count_matched_tokens(window, query) & count_matched_tokens(query, window)
        ).total()
        return overlap / (len(window) + len(query) - overlap)

    doc, query = (
        re.findall(r"[^\W_]+", raw_text.lower().replace("ß", "ss"))
        for raw_text in (text, passage)
    )
    return max(
        score_window(doc[start : start + len(query)])
        for start in range(max(1, len(doc) - len(query) + 1))
    )


def best_window_jaccard(text: str, passage: str, width: int = 5) -> float:
    def get_shingles(raw_text: str) -> list[tuple]:
        tokens = re.findall(r"[^\W_]+", raw_text.lower().replace("ß", "ss"))
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    doc_shingles = get_shingles(text)
    query_counts = Counter(get_shingles(passage))
    size = query_counts.total()
    windows = [
        Counter(doc_shingles[start : start + size])
        for start in range(max(1, len(doc_shingles) - size + 1))
    ]
    return max(
        (window & query_counts).total() / (window | query_counts).total()
        for window in windows
    )


def find_base_phrases(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    ngrams = [(label, phrase.split()) for label, phrase in phrases.items()]
    return len(tokens), [
        (i, label)
        for i in range(len(tokens))
        for label, ngram in ngrams
        if tokens[i : i + len(ngram)] == ngram
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one trie node per conversation prefix.

    Each node is a tuple of the minimum conversation ID, depth, parent's minimum conversation ID, conversation count,
    child count, leaf count, characters saved by prefix sharing, and a digest of the IDs that end at the node.
    """
    members, children = {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
            children.setdefault(tuple(turns[:depth]), set()).update(
                turns[depth : depth + 1]
            )
    leaf_counts = dict.fromkeys(members, 0)
    saved_chars = dict.fromkeys(members, 0)
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            saved_chars[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    return sorted(
        (
            ids[0],
            len(prefix),
            members[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(children[prefix]),
            leaf_counts[prefix],
            saved_chars[prefix],
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(prefix)
                )
            ),
        )
        for prefix, ids in members.items()
    )
