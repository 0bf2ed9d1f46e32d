import math

import numpy as np
import pytest

from tests import brute_force
from tiercast.features.training_set import ID_FOLDS
from tiercast.models import search
from tiercast.models.catalog import poly_ridge
from tiercast.schema import TARGET


def ridge_spearman(train_rows, eval_rows, alpha, degree) -> float:
    return brute_force.spearman(
        eval_rows[TARGET],
        brute_force.predict_log_ridge(train_rows, eval_rows, alpha, degree=int(degree)),
    )


def test_search_rejects_unknown_parameter_or_method_before_reading_data():
    with pytest.raises(ValueError, match="depth"):
        search.search(
            None,
            [poly_ridge()],
            {"poly_ridge": {"depth": search.Choice(1)}},
            ID_FOLDS,
            "r2_log",
            {},
            "grid",
        )
    with pytest.raises(ValueError, match="annealing"):
        search.search(None, [poly_ridge()], {}, ID_FOLDS, "r2_log", {}, "annealing")
