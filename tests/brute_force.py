"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
import zlib
from collections.abc import Sequence
from hashlib import md5
from pathlib import Path

import numpy as np
import pandas as pd

from stratafit.plans.patients.preparation import DIAGNOSES
from stratafit.plans.patients.preparation_sql import SPLIT_CTES
from stratafit.sources.tables import MEASUREMENTS
from tests.support import run_sql

ID_PATTERN = re.compile("[0-9]{1,18}")
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def read_archive_members(content: bytes | None) -> dict[str, list[str]] | None:
    """Return the lines of each ZIP member by name, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            texts = {
                name: archive.read(name).decode(errors="replace")
                for name in archive.namelist()
            }
    except (zipfile.BadZipFile, zlib.error):
        return None
    return {
        name: text.removesuffix("\n").split("\n") if text else []
        for name, text in texts.items()
    }


def rating_of(line: str) -> tuple[int, int, float, int] | None:
    """Parse a rating line into its four fields, or return None if it is invalid."""
    fields = [field.strip(" ") for field in line.removesuffix("\r").split("::")]
    if len(fields) != 4 or not all(ID_PATTERN.fullmatch(fields[i]) for i in (0, 1, 3)):
        return None
    if (
        not re.fullmatch(r"[0-9]+(\.[0-9]+)?", fields[2])
        or not 0.5 <= float(fields[2]) <= 5
    ):
        return None
    return int(fields[0]), int(fields[1]), float(fields[2]), int(fields[3])


def parse_archived_ratings(archives: Sequence[tuple]) -> list[tuple]:
    """Return the archive ID, line number and parsed fields of each valid rating line."""
    return [
        (archive_id, line_no, *rating_of(line))
        for archive_id, _, content in archives
        for line_no, line in enumerate(
            (read_archive_members(content) or {}).get("export/ratings.dat", []), 1
        )
        if rating_of(line)
    ]


def parse_archived_catalogue(archives: Sequence[tuple]) -> list[tuple]:
    """Return each movie's latest record (ID, title, genres, archive ID) and its total line count."""
    catalogue: dict[int, tuple] = {}
    for archive_id, _, content in sorted(archives, key=lambda archive: archive[0]):
        for line in (read_archive_members(content) or {}).get("export/movies.dat", []):
            movie_id, title, genres = [*line.removesuffix("\r").split("::", 2), "", ""][
                :3
            ]
            if ID_PATTERN.fullmatch(movie_id.strip(" ")):
                previous_count = catalogue.get(int(movie_id), (0,))[-1]
                catalogue[int(movie_id)] = (
                    int(movie_id),
                    title,
                    genres,
                    archive_id,
                    previous_count + 1,
                )
    return list(catalogue.values())


def parse_csv_table(text: str | None) -> tuple[list[str], list[tuple[int, list[str]]]]:
    """Return the CSV header and the numbered records whose field count matches it."""
    records = [
        record
        for record in csv.reader(io.StringIO((text or "").removeprefix("\ufeff"), ""))
        if record
    ]
    header = records[0] if records else []
    return header, [
        (record_no, record)
        for record_no, record in enumerate(records[1:], 1)
        if len(record) == len(header)
    ]


def parse_patient_files(files: Sequence[tuple]) -> list[tuple]:
    """Return the file ID, record number, measurements and diagnosis of each record with the expected field count."""
    rows = []
    for file_id, _, text in files:
        header, records = parse_csv_table(text)
        for record_no, record in records:
            fields = dict(reversed(list(zip(header, record))))
            label = None if fields.get("class") in ("", "NA") else fields.get("class")
            rows.append(
                (
                    file_id,
                    record_no,
                    *(_number(fields.get(name, "")) for name in MEASUREMENTS),
                    label,
                )
            )
    return rows


def _number(text: str) -> float | None:
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text.strip(" ")) and math.isfinite(float(text))
        else None
    )


def patient_sets(data_dir: str | Path) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train and test splits, sorted by patient ID."""
    train_sql, test_sql = (
        f"WITH {SPLIT_CTES} FROM {name} ORDER BY patient_id"
        for name in ("train", "test")
    )
    return (
        run_sql(train_sql, data_dir).to_pandas(),
        run_sql(test_sql, data_dir).to_pandas(),
    )


def bootstrap(n_rows: int, times: int = 25, seed: int = 1) -> np.ndarray:
    """Return how often each row is drawn in each bootstrap resample, with shape (times, n_rows)."""
    weights = np.zeros((times, n_rows), int)
    for resample, draw in np.ndindex(times, n_rows):
        digest = md5(f"{seed}:boot:{resample + 1}:{draw + 1}".encode()).hexdigest()
        weights[resample, int(digest[:15], 16) % n_rows] += 1
    return weights


def points(patients: pd.DataFrame) -> np.ndarray:
    """Return the patients' measurements as a feature matrix."""
    return patients[list(MEASUREMENTS)].to_numpy()


def classes(patients: pd.DataFrame) -> np.ndarray:
    """Encode the patients' diagnoses as zero-based class indices."""
    return np.array([DIAGNOSES.index(name) for name in patients.diagnosis])


def intake_statuses(intake: pd.DataFrame) -> list[str]:
    """Return each intake record's status: "scored" or its rejection reason."""
    rejection_masks = [
        ~np.isfinite(points(intake)).all(axis=1),
        intake.degree_spondylolisthesis >= 400,
    ]
    return np.select(rejection_masks, ["incomplete", "outlier"], "scored").tolist()


def squared_distances(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to `query`, summing the terms in column order."""
    return sum(((candidates - query) ** 2).T)


def knn_votes(
    query: np.ndarray,
    train: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    k_values: Sequence[int],
) -> list[tuple[np.ndarray, float]]:
    """Return the votes per class and the distance to the farthest voting neighbor for each k."""
    distances = squared_distances(query, train)
    order = np.argsort(distances)
    n_closer = np.append(0, weights[order].cumsum())[
        np.searchsorted(distances[order], distances)
    ]
    neighbor_masks = [(n_closer < k) & (weights > 0) for k in k_values]
    return [
        (
            np.bincount(labels[mask], weights[mask], 3).astype(int),
            math.sqrt(distances[mask].max()),
        )
        for mask in neighbor_masks
    ]


def accuracy_and_kappa(
    predicted: np.ndarray, actual: np.ndarray
) -> tuple[float, float]:
    """Return the accuracy and Cohen's kappa."""
    accuracy = np.mean(predicted == actual)
    chance_agreement = sum(
        np.mean(predicted == c) * np.mean(actual == c) for c in range(3)
    )
    return float(accuracy), float(
        (accuracy - chance_agreement) / (1 - chance_agreement)
    )


def knn_curve(
    train: np.ndarray,
    labels: np.ndarray,
    resamples: np.ndarray,
    k_values: Sequence[int],
) -> list[tuple]:
    """Return the mean and standard deviation of out-of-bag accuracy and kappa for each k, flagging the best k."""
    scores = []
    for weights in resamples:
        oob_indices = np.flatnonzero(weights == 0)
        predictions = [
            [
                votes.argmax()
                for votes, _ in knn_votes(train[i], train, labels, weights, k_values)
            ]
            for i in oob_indices
        ]
        scores.append(
            [
                accuracy_and_kappa(column, labels[oob_indices])
                for column in np.transpose(predictions)
            ]
        )
    means = np.mean(scores, axis=0).tolist()
    std_devs = np.std(scores, axis=0, ddof=1).tolist()
    _, best_k = max((round(mean[0], 12), k) for k, mean in zip(k_values, means))
    return [
        (k, mean[0], sd[0], mean[1], sd[1], k == best_k)
        for k, mean, sd in zip(k_values, means, std_devs)
    ]


def softmax_probabilities(
    train: np.ndarray, labels: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return maximum-likelihood class probabilities, fitted by gradient descent with momentum on whitened inputs."""
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(train.T))
    component_mask = eigenvalues > 1e-9 * eigenvalues.max()
    whitening_matrix = eigenvectors[:, component_mask] / np.sqrt(
        eigenvalues[component_mask]
    )
    x_train, x_query = (
        np.column_stack([np.ones(len(x)), (x - train.mean(axis=0)) @ whitening_matrix])
        for x in (train, queries)
    )
    one_hot_labels = np.eye(labels.max() + 1)[labels]
    weights = velocity = np.zeros((x_train.shape[1], one_hot_labels.shape[1]))
    for _ in range(20_000):
        velocity = 0.995 * velocity - 0.5 * x_train.T @ (
            softmax(x_train @ weights) - one_hot_labels
        ) / len(train)
        weights = weights + velocity
    return softmax(x_query @ weights)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Return the row-wise softmax of `logits`."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
