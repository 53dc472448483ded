"""Test the suffix automaton against brute force, and licence scanning on synthetic files."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import TEXT_SCHEMA, replace_random_words, prose
from tests.support import assert_matches_sql, collect_multiset
from tierhouse.llm import jobs, jobs_sql
from tierhouse.llm.filters.licence_templates import NOTICES, PHRASES, Template
from tierhouse.llm.filters.licences import LicenceScanner, scan_licences
from tierhouse.llm.filters.suffix_automaton import SuffixAutomaton


def scan_spans(texts, templates=PHRASES + NOTICES):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return LicenceScanner(templates, 5, 20, 0.6).scan(batch)["spans"]


def find_notices(text):
    return [span for span in scan_spans([text])[0] if not span["is_phrase"]]


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_return_longest_matching_suffixes(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), start=1):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)
        assert automaton.places[state] == [
            (sequence_id, stop)
            for sequence_id, sequence in enumerate(sequences)
            for stop in range(len(sequence) + 1)
            if length and sequence[:stop].endswith(text[end - length : end])
        ]


@given(st.lists(st.text("abcx", max_size=15), min_size=1, max_size=4))
def test_finds_all_overlapping_phrases_within_document_boundaries(texts):
    phrases = ["aa", "ab", "cab", "abca"]
    templates = [
        Template(phrase, " ".join(phrase), is_phrase=True) for phrase in phrases
    ]
    for text, spans in zip(
        texts, scan_spans(["-".join(t).upper() for t in texts], templates)
    ):
        expected = [
            (start, p)
            for start in range(len(text))
            for p in phrases
            if text.startswith(p, start)
        ]
        assert sorted((span["first_word"], span["label"]) for span in spans) == sorted(
            expected
        )


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_notice_in_comment_matches_only_its_own_template(notice):
    (span,) = find_notices(
        prose(0, 30) + "\n# " + notice.text.replace("\n", "\n# ") + prose(1)
    )
    assert (span["label"], span["first_word"], span["coverage"]) == (
        notice.label,
        30,
        1.0,
    )


def test_chains_matches_across_edits_but_not_long_gaps():
    (text,) = [notice.text for notice in NOTICES if notice.label == "mit"]
    (span,) = find_notices(replace_random_words(text, 4, seed=1))
    assert 0.8 < span["coverage"] < 1
    words = text.split()
    assert not find_notices(" ".join([*words[:42], prose(0, 25), *words[42:]]))
    assert not find_notices(" ".join([*words[42:], *words[:42]]))
    assert len(find_notices(f"{text} {text}")) == 2


def test_finds_licence_at_end_of_long_text(frame):
    (row,) = scan_licences(
        frame([(1, "word " * 300_000 + "MIT License")], TEXT_SCHEMA)
    ).collect()
    assert (row.n_words, row.spans) == (300_002, [("mit", True, 300_000, 300_002, 1.0)])


def test_preserves_edge_case_rows_and_handles_empty_input(odd_docs, no_docs):
    result_df = scan_licences(odd_docs)
    assert collect_multiset(result_df.select("doc_id")) == collect_multiset(
        odd_docs.select("doc_id")
    )
    assert not any(row.spans for row in result_df.collect())
    assert scan_licences(no_docs).isEmpty()


def test_job_matches_reference_sql_and_preserves_licence_name_labels(spark, data_dir):
    report_df = jobs.licence_report(spark, data_dir)
    assert_matches_sql(
        report_df.drop("labels", "score"), jobs_sql.LICENCE_NAME_POSITIONS, data_dir
    )
    for row in report_df.collect():
        assert (row.labels, row.score) == (row.base_labels, float(row.n_base > 0))
