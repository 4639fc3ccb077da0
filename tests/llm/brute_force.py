"""Brute-force reference implementations of the corpus operators, sharing no code with them."""

import hashlib
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from itertools import combinations

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def shingles(text):
    words = WORD_PATTERN.findall(fold(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def group_duplicate_texts(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlap_counts.items()
        if 100 * overlap >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components(shingle_sets, edges).items()
    }


def group_duplicate_vectors(rows, threshold=0.93):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return {
        vec_id: (int(degree), component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    }


def neighbours(vectors, query_id, k):
    scores = {
        vec_id: float(np.dot(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]


def _is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_core_spans(text):
    pii_rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: all(int(part) <= 255 for part in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and _is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def find_phrase_matches(text, phrases):
    """Return the text's word count and the (start, label) of every phrase match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
    tokenized_phrases = [(label, phrase.split()) for label, phrase in phrases]
    return len(words), [
        (start, label)
        for start in range(len(words))
        for label, tokens in tokenized_phrases
        if words[start : start + len(tokens)] == tokens
    ]


def find_recurring_lines(texts):
    """Return each text's indices of lines that have a similar line in enough distinct texts, comparing all pairs."""

    def tokenize(line):
        words = WORD_PATTERN.findall(line)
        masked = [None if re.search("[0-9]", word) else word for word in words]
        return masked if any(masked) else words

    def is_similar(left, right):
        match_count = sum(a == b for a, b in zip(left[2:], right[2:]))
        return (
            len(left) == len(right)
            and left[:2] == right[:2]
            and 2 * match_count >= len(left[2:])
        )

    def is_recurring(line):
        doc_frequency = sum(
            any(is_similar(line, other) for other in doc_lines)
            for doc_lines in lines_by_text.values()
        )
        return doc_frequency >= (20 if len(line) <= 3 else 2 if len(line) > 50 else 3)

    lines_by_text = {
        text: [tokenize(line) for line in text.split("\n")] for text in texts
    }
    return {
        text: [
            index for index, line in enumerate(doc_lines) if line and is_recurring(line)
        ]
        for text, doc_lines in lines_by_text.items()
    }


class _TextBlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = [""]

    def handle_starttag(self, tag, attributes):
        if tag in ("p", "h1"):
            self.blocks.append("")
        elif tag == "br":
            self.blocks[-1] += " "

    def handle_data(self, data):
        self.blocks[-1] += data


def extract_article_text(markup):
    """Extract the headings and paragraphs of a page's single article element with the standard library parser."""
    parser = _TextBlockParser()
    parser.feed((markup or "").partition("<article>")[2].partition("</article>")[0])
    parser.close()
    return "\n\n".join(
        " ".join(block.split()) for block in parser.blocks if block.strip()
    )


def replace_random_words(words, num_replacements, rng):
    """Replace ``num_replacements`` randomly chosen words with new ones and return the joined text."""
    mutated = list(words)
    for index in rng.choice(len(mutated), num_replacements, replace=False):
        mutated[index] = random_words(1, rng)[0]
    return " ".join(mutated)


def random_words(count, rng):
    return [
        "".join(letters)
        for letters in rng.choice(list("abcdefghijklmnopqrstuvwxyzé"), (count, 7))
    ]
