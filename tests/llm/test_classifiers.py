"""Test held-out accuracy and edge-case handling of the quality and language classifiers."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_rows, collect_sorted_rows
from tillhouse.llm import language_id, quality, queries
from tillhouse.llm.sampling import collect_stratified_sample
from tillhouse.operators.columns import assign

FOLD_HASH_SQL = "crc32(CAST(string(doc_id) AS BINARY))"


def _compute_fold_hash(doc_id):
    return zlib.crc32(str(doc_id).encode())


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "IF(id % 25 = 0, 'few', 'many') AS label"
    )
    sample, repartitioned_sample = (
        collect_stratified_sample(df, df.select("doc_id", "label"), F.col("text"), 100)
        for df in (docs, docs.repartition(3))
    )
    assert sample == repartitioned_sample
    assert len(sample[0]) == 100 and 35 <= Counter(sample[0])["few"] <= 65


class TestQuality:
    @pytest.fixture(scope="class")
    def model(self, spark):
        # Simulate low-quality text by appending symbols to each word.
        texts = [
            (
                generate_text(seed)
                if seed % 2
                else generate_text(seed).replace(" ", "### ")
            )
            for seed in range(40)
        ]
        labels = [
            *((seed, seed % 2) for seed in range(40)),
            (1, 1),
            (2, None),
            (None, 1),
            (3, 7),
            (99, 0),
        ]
        docs = create_documents_df(spark, enumerate(texts))
        return quality.fit_quality_model(
            docs, create_df(spark, "doc_id long, quality int", labels), dimensions=8
        )

    def test_predicts_held_out_labels_without_leakage(
        self, spark, sample_dir, tmp_path
    ):
        labels_df = queries.read_table(spark, sample_dir, "labels")
        scored = collect_sorted_rows(queries.quality_scores(spark, sample_dir))
        true_labels = dict(collect_rows(labels_df, "doc_id", "quality"))
        assert all(
            held_out == (_compute_fold_hash(doc_id) % 3 == 1)
            and prediction == (score >= 0.5)
            for doc_id, held_out, score, prediction in scored
        )
        for label in (0, 1):
            assert (
                np.mean(
                    [
                        row[3] == label
                        for row in scored
                        if row[1] and true_labels.get(row[0]) == label
                    ]
                )
                >= 0.9
            )

        flipped_df = assign(
            labels_df, quality=f"IF({FOLD_HASH_SQL} % 3 = 1, 1 - quality, quality)"
        )
        flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
        docs = queries.read_table(spark, sample_dir, "documents").select(
            "doc_id", "text"
        )
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        assert (
            collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scored
        )

    def test_scores_match_exact_weighted_knn(self, spark, model):
        texts = [
            generate_text(100 + num_noisy).replace(" ", "### ", num_noisy)
            for num_noisy in range(0, 80, 4)
        ]
        expected = []
        for text in texts:
            latent = (quality.term_vector(text) - model.centre) @ model.projection
            similarities = model.examples @ latent / np.linalg.norm(latent)
            nearest = np.argsort(similarities)[-5:]
            expected.append(
                np.average(model.labels[nearest], weights=similarities[nearest].clip(0))
            )
        scores = collect_sorted_rows(
            quality.score_quality(
                create_documents_df(spark, enumerate(texts)), model, neighbours=5
            )
        )
        assert len(model.labels) == 40
        assert [score for _, score in scores] == pytest.approx(expected, abs=1e-4)
        assert expected[0] == 1 and expected[-1] == 0

    def test_score_includes_all_tied_neighbours(self):
        tied_model = quality.QualityModel(
            np.zeros(2), np.eye(2), np.array([[1.0, 0]] * 4), np.array([1.0, 0, 0, 0])
        )
        assert tied_model.score(np.array([[2.0, 0]]), neighbours=1) == pytest.approx(
            [0.25]
        )

    def test_scores_edge_case_rows_without_truncating_long_texts(self, spark, model):
        rows = [
            *make_edge_case_rows(),
            (
                99,
                generate_text(7, 1000)
                + " "
                + generate_text(8, 50_000).replace(" ", "### "),
            ),
        ]
        scores = collect_sorted_rows(
            quality.score_quality(create_documents_df(spark, rows), model)
        )
        assert_same_rows([row[:1] for row in scores], [row[:1] for row in rows])
        assert all(0 <= score <= 1 for _, score in scores) and scores[-1][1] < 0.5

    def test_score_defaults_to_half_without_labels(self, spark):
        empty_df = create_documents_df(spark, [])
        empty_model = quality.fit_quality_model(
            empty_df, create_df(spark, "doc_id long, quality int", [])
        )
        assert collect_sorted_rows(
            quality.score_quality(
                create_documents_df(spark, [(1, "text")]), empty_model
            )
        ) == [(1, 0.5)]
        assert quality.score_quality(empty_df, empty_model).collect() == []


class TestLanguages:
    @pytest.fixture(scope="class")
    def model(self, spark):
        languages = list(SYLLABLES) * 60
        rows = [
            (seed, generate_text(seed, 1 + seed % 40, language), language)
            for seed, language in enumerate(languages)
        ]
        rows += [
            rows[0],
            (500, generate_text(1), None),
            (None, generate_text(2), "xx"),
            (501, "123", "xx"),
            (502, None, "xx"),
        ]
        return language_id.fit_language_model(
            create_documents_df(spark, rows), steps=2000
        )

    def test_predicts_held_out_languages_without_leakage(
        self, spark, sample_dir, tmp_path
    ):
        docs = queries.read_table(spark, sample_dir, "documents")
        predictions = collect_sorted_rows(queries.languages(spark, sample_dir))
        true_labels = dict(collect_rows(docs, "doc_id", "lang"))
        assert all(
            row[1] == (_compute_fold_hash(row[0]) % 5 == 0) for row in predictions
        )
        assert (
            np.mean(
                [
                    row[2] == true_labels[row[0]]
                    for row in predictions
                    if row[1] and row[2] != "und"
                ]
            )
            >= 0.98
        )
        assert np.mean([row[4] for row in predictions if row[2] != "und"]) <= 0.01

        assign(docs, lang=f"IF({FOLD_HASH_SQL} % 5 = 0, 'xx', lang)").write.parquet(
            str(tmp_path / "documents.parquet")
        )
        assert (
            collect_sorted_rows(queries.languages(spark, str(tmp_path))) == predictions
        )

    def test_handles_edge_case_rows(self, spark, model):
        predictions = collect_rows(
            language_id.identify_languages(
                create_documents_df(spark, make_edge_case_rows()), model
            )
        )
        assert model.languages == ["de", "en", "fr"]
        assert_same_rows(
            [row[:1] for row in predictions], [row[:1] for row in make_edge_case_rows()]
        )
        assert sorted(row for row in predictions if row[1] == "und") == [
            (doc_id, "und", 0, True) for doc_id in range(4)
        ]
        assert all(0 <= row[2] <= 1 for row in predictions)

    def test_uses_full_text_and_rejects_unknown_scripts(self, spark, model):
        texts = [
            generate_text(1, 20_000, "en") + " " + generate_text(2, 100_000, "de"),
            "посылка пришла вовремя и без повреждений",
        ]
        predictions = collect_sorted_rows(
            language_id.identify_languages(
                create_documents_df(spark, enumerate(texts)), model
            )
        )
        assert (predictions[0][1], predictions[0][3], predictions[1][3]) == (
            "de",
            False,
            True,
        )

    def test_subwords_respect_word_boundaries_regardless_of_chunk_size(
        self, monkeypatch
    ):
        assert len(next(language_id._hash_subwords("Ab, 7 c"))) == len(
            "a b _a ab b_ _ab ab_ _ab_ c _c c_ _c_".split()
        )
        expected = language_id._encode_subword_counts(generate_text(1))
        monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
        assert language_id._encode_subword_counts(generate_text(1)) == expected

    def test_scores_are_calibrated_with_25_percent_label_noise(self, spark):
        def make_noisy_rows(seeds):
            true_labels = {seed: ["en", "de"][seed % 2] for seed in seeds}
            noisy_labels = {
                seed: ["en", "de"][(seed + (_compute_fold_hash(seed) % 4 == 0)) % 2]
                for seed in seeds
            }
            return [
                (seed, generate_text(seed, 60, true_labels[seed]), noisy_labels[seed])
                for seed in seeds
            ]

        noisy_model = language_id.fit_language_model(
            create_documents_df(spark, make_noisy_rows(range(1500))), steps=3000
        )
        predictions = [
            (*noisy_model.predict(text), label)
            for _, text, label in make_noisy_rows(range(2000, 3000))
        ]
        accuracy = np.mean([language == label for language, _, label in predictions])
        assert np.mean([score for _, score, _ in predictions]) == pytest.approx(
            accuracy, abs=0.06
        )

    def test_language_is_undetermined_without_training_data(self, spark):
        empty_df = create_documents_df(spark, [])
        empty_model = language_id.fit_language_model(empty_df)
        assert collect_sorted_rows(
            language_id.identify_languages(
                create_documents_df(spark, [(1, "text")]), empty_model
            )
        ) == [(1, "und", 0, True)]
        assert language_id.identify_languages(empty_df, empty_model).collect() == []
