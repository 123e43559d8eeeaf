"""Brute-force reference implementations of the text normalisation and matching rules, in plain Python."""

import re
import unicodedata

ASCII_SPACE = " \t\n\x0b\f\r"
PADDING = "".join(map(chr, range(0x21)))


def title_key(title: str | None) -> str | None:
    if title is None:
        return None
    valid_chars = [
        char
        for char in title.lower().strip(PADDING)
        if char in ASCII_SPACE or unicodedata.category(char)[0] in "LN"
    ]
    return re.sub(f"[{ASCII_SPACE}]+", " ", "".join(valid_chars))


def first_int(text: str | None) -> int | None:
    digits = re.search("[0-9]+", text or "")
    return int(digits[0]) if digits and int(digits[0]) < 2**31 else None


def relaxed_title(title: str, year: int) -> str:
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", title)
        if unicodedata.category(char)[0] != "M"
    )
    words = [word for word in unaccented.split(" ") if word]
    if words and words[-1] == str(year):
        words.pop()
    return "".join(word for word in words if word not in ("the", "a", "an", "and"))


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def nearest_spelling(text: str, targets: list[str]) -> tuple[str, int] | None:
    distances = [
        (edit_distance(text, target), target)
        for target in targets
        if abs(len(target) - len(text)) <= 2
    ]
    distance, match = min(distances, default=(3, None))
    return (match, distance) if distance <= 2 else None


def similar_pairs(texts: set[str], threshold: float) -> dict[tuple[str, str], float]:
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    jaccard_scores = {
        (left, right): len(trigrams[left] & trigrams[right])
        / len(trigrams[left] | trigrams[right])
        for left in trigrams
        for right in trigrams
        if left < right
    }
    return {
        pair: similarity
        for pair, similarity in jaccard_scores.items()
        if similarity >= threshold
    }
