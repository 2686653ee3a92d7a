"""Small hand-worked cases for the operators, built inside each test."""

import math

import pytest

# Patients made up for the tests.
FIXTURE = [
    ("P1", 2, 104, 96, 58, 24, 91, 38.9, 6, 13, 7, 0.25),
    ("P2", 3, 88, 124, 78, 18, 96, 37.4, 2, 15, 4, 0.4),
    ("P3", 3, 76, 138, 84, 15, 98, 36.6, 1, 15, 3, 0.4),
    ("P4", 5, 66, 116, 72, 12, 99, 36.9, 0, 15, 0, 0.1),
]
FIXTURE_SCHEMA = ("patient_id string, triage_acuity int, heart_rate int, systolic_bp int, "
                  "diastolic_bp int, respiratory_rate int, spo2 int, temperature_c double, "
                  "news2_score int, gcs_total int, pain_score int, arrival_mode_enc double")


def test_column_roles():
    from acuity import config
    assert len(config.SPECIALIST_COLS) == 13 and len(set(config.SPECIALIST_COLS)) == 13
    assert len(config.VITAL_COLS) == 12 and len(config.HISTORY_FLAGS) == 24
    assert config.SEED == 42 and config.N_FOLDS == 5
