import random
import re
from functools import cache
from itertools import count, pairwise

import pytest

from rentfold.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from rentfold.llm.licenses import scan_licenses
from rentfold.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)

COLUMNS = [
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def scan(text, templates=LICENSE_TEMPLATES, stride=64):
    """Compare every block with every template by brute force, without candidate filtering."""
    tokens = words(text)
    phrase_matches = [
        (i, label)
        for phrase, label in LICENSE_PHRASES.items()
        for i in range(len(tokens))
        if tokens[i : i + phrase.count(" ") + 1] == phrase.split()
    ]

    @cache
    def get_block_bigrams(step):
        return [
            set(pairwise(tokens[i : i + 2 * step])) for i in range(0, len(tokens), step)
        ]

    template_matches = []
    for label, template in (
        (label, words(text)) for label, texts in templates.items() for text in texts
    ):
        bigrams, step = set(pairwise(template)), next(
            stride << n for n in count() if stride << n >= len(template)
        )
        overlaps = (len(block & bigrams) for block in get_block_bigrams(step))
        template_matches += [
            (label, overlap / len(bigrams))
            for overlap in overlaps
            if 5 * overlap >= 4 * len(bigrams)
        ]
    starts = [i for i, _ in phrase_matches]
    base_labels = {label for _, label in phrase_matches}
    labels = ",".join(sorted(base_labels | {label for label, _ in template_matches}))
    score = max((containment for _, containment in template_matches), default=0.0)
    return (
        len(tokens),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        labels,
        score,
    )


def collect_scan_results(df):
    return {row.doc_id: tuple(row[name] for name in COLUMNS) for row in df.collect()}


def test_matches_brute_force_on_sample(spark, sample_dir):
    assert collect_scan_results(document_licenses(spark, sample_dir)) == {
        i: scan(text) for i, text in load_sample_texts(sample_dir)
    }


def test_candidate_filters_have_no_false_negatives(spark):
    rng = random.Random(0)
    make_text = lambda word_count: " ".join(rng.choices("abcde", k=word_count))
    templates = {f"t{i}": [make_text(rng.randint(3, 12))] for i in range(12)} | {
        "long": [make_text(13), make_text(30)]
    }
    texts = [make_text(rng.randint(0, 60)) for _ in range(150)]
    actual = collect_scan_results(
        scan_licenses(documents(spark, texts), templates, stride=12)
    )
    assert actual == {i: scan(text, templates, 12) for i, text in enumerate(texts)}
    assert len({row[5] for row in actual.values()}) > 20


def test_handles_edge_case_texts_and_edited_notices(spark):
    edited_notice = (
        LICENSE_TEMPLATES["bsd"][0]
        .replace("permitted", "allowed")
        .replace(" ", "\n * ")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT-License; mit_license, général public license",
        "the MIT",
        f"{generate_text(1, 100_000)} {edited_notice} {generate_text(2, 70)}",
    ]
    actual = collect_scan_results(
        scan_licenses(add_conflicting_columns(documents(spark, texts)))
    )
    assert actual == dict(enumerate(map(scan, texts)))
    assert actual[len(texts) - 1][5] == "bsd" and actual[len(texts) - 1][6] < 1


def test_scans_rows_independently(spark):
    rows = [
        (1, "All rights"),
        (1, "rights reserved"),
        (None, "All rights reserved."),
        (2, "MIT license"),
        (2, "MIT license"),
    ]
    labels = sorted(
        row.labels for row in scan_licenses(documents(spark, rows)).collect()
    )
    assert labels == ["", "", "all-rights-reserved", "mit", "mit"]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_detects_edited_and_rewrapped_full_licenses_in_long_documents(spark):
    templates = {
        label: LICENSE_TEMPLATES[label][-1:]
        for label in ("apache", "bsd", "gpl", "isc", "mit")
    } | {"x": [generate_text(0, 65)]}
    assert all(len(words(text)) > 64 for [text] in templates.values())

    def edit_and_rewrap(text):
        return "\n# ".join(
            "Acme" if i % 25 == 20 else word for i, word in enumerate(text.split())
        )

    texts = [
        f"{generate_text(n, 3000 + 77 * n)} {edit_and_rewrap(text)} {generate_text(-n, 900)}"
        for n, [text] in enumerate(templates.values(), 1)
    ]
    actual = collect_scan_results(scan_licenses(documents(spark, texts), templates))
    assert actual == {i: scan(text, templates) for i, text in enumerate(texts)}
    assert [actual[i][5] for i in range(len(texts))] == list(templates) and all(
        0.8 <= row[6] < 1 for row in actual.values()
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), {"short": ["MIT"]})
