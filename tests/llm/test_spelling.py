"""Spelling variants against a search through all possible neighbours."""

import random

from vigil.llm import spelling


def plain_variants(counts, times=2):
    """What group_variants returns, found by trying every change to every word."""
    letters = {c for word in counts for c in word}
    near, form = {}, {}
    for word in counts:
        ends = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        changed = {a + b[1:] for a, b in ends if b} | {a + c + b[1:] for a, b in ends if b for c in letters} | {a + c + b for a, b in ends for c in letters}
        near[word] = [other for other in changed if other in counts and other != word]
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def as_words(spark, counts):
    return spark.createDataFrame([(word, n, word) for word, n in counts.items()], "word string, n long, rank string")


def test_variants_of_random_words(spark):
    # A small alphabet gives double letters, ties and long chains of forms.
    random.seed(5)
    counts = {"".join(random.choices("abé", k=random.randint(1, 7))): 2 ** random.randint(0, 12) for _ in range(900)}
    found = spelling.group_variants(as_words(spark, counts)).collect()
    assert {tuple(row) for row in found} == plain_variants(counts) and len(found) == len(counts)


def test_long_words_and_no_words(spark):
    long = "ab" * 20_000
    counts = {long: 3, long[1:]: 9, long[2:]: 1}
    assert {tuple(row) for row in spelling.group_variants(as_words(spark, counts)).collect()} == {
        (long, long[1:], long[1:], 3, 1, 9),
        (long[1:], None, long[1:], 9, 2, None),
        (long[2:], long[1:], long[1:], 1, 1, 9),
    }
    assert spelling.group_variants(as_words(spark, {}).union(spark.createDataFrame([(None, 3, None)], "word string, n long, rank string"))).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Étage étage ÉTAGE letters", "x letters,LETTERS\nletter5", None, "", "1234", "letters" * 2, "abcde " * 70_000]
    docs = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, n int")
    found = {row.word: row.n for row in spelling.count_words(docs, min_length=5, min_count=1).collect()}
    # Only A-Z are lower-cased.
    assert found == {"Étage": 2, "étage": 1, "letters": 3, "letter": 1, "lettersletters": 1, "abcde": 70_000}
    assert {row.word for row in spelling.count_words(docs).collect()} == {"letters", "abcde"}
    assert spelling.count_words(docs.limit(0)).collect() == []
