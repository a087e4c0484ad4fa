"""Exponential smoothing per series: Holt-Winters (additive trend and season) and Holt.

Each series is one row that holds its weeks as arrays, a few hundred values however
large the data grows. A task takes series of similar length together: the recurrence
runs over all of them and all candidate (alpha, beta, gamma) at once as NumPy vectors.
Each series' candidate with the lowest one-step training error is then refined, weights
and starting values together, and forecasts the test span, floored at 0.

Which method a series gets follows its length: seasonal smoothing needs two full
seasons of training rows, trend-only smoothing needs n >= season + 8 rows, and
shorter eligible series take the flat fallback forecast.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators.baselines import HOLT_WINTERS, short_series_fallback
from restock.operators.demand import SERIES_KEYS, spread_series
from restock.operators.splits import packed_series, tested_weeks, train_size_expr, with_positions

# Smoothing weights for level, trend and season from which the fit starts.
ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7)
BETAS = (0.01, 0.05, 0.1, 0.2)
GAMMAS = (0.05, 0.1, 0.2, 0.4)

# Series that are fitted together; more would leave the processor's cache.
BLOCK = 32

# Refinement ends after so many steps, or when a step lowers the error by less than this share.
REFINE_STEPS = 8
REFINE_GAIN = 1e-4
# Damping of the steps that are tried at once, from nearly a full Gauss-Newton step to a cautious one.
DAMPING = (1e-3, 1e-2, 0.1, 1.0, 10.0)


def refine_all(residuals: Callable[[np.ndarray], np.ndarray], starts: np.ndarray, weights: int) -> np.ndarray:
    """Parameters with the lowest squared error near each of ``starts``, all changed at once (Levenberg-Marquardt).

    The starts are fits of their own, a row each. ``residuals`` maps (fit, trial, parameter) to errors
    by (row, fit, trial). The first ``weights`` parameters stay between 0 and 1; the others, starting
    values, are free.
    """
    fits, size = np.arange(len(starts)), starts.shape[1]
    nudge = np.where(np.arange(size) < weights, 1e-4, 1e-4 * np.maximum(np.abs(starts), 1.0))
    trials, best, error, going = starts[:, None], starts.copy(), np.full(len(starts), np.inf), np.full(len(starts), True)
    for _ in range(REFINE_STEPS):
        # Each trial comes with one column for every parameter nudged, which give its derivatives.
        nudged = trials[:, :, None] + (nudge[:, :, None] * np.eye(size))[:, None]
        columns = np.concatenate([trials[:, :, None], nudged], axis=2)
        found = residuals(columns.reshape(len(starts), -1, size)).reshape(-1, *columns.shape[:3])
        errors = (found[..., 0] ** 2).sum(axis=0)
        at = np.argmin(errors, axis=1)
        going &= errors[fits, at] < error * (1 - REFINE_GAIN)
        if not going.any():
            break
        best[going], error[going] = trials[fits, at][going], errors[fits, at][going]
        chosen = found[:, fits, at]
        slopes = ((chosen[..., 1:] - chosen[..., :1]) / nudge).transpose(1, 0, 2)
        square = slopes.transpose(0, 2, 1) @ slopes
        diagonal = square.diagonal(axis1=1, axis2=2)
        weight = (diagonal + 1e-12 * (1 + diagonal.max(axis=1, keepdims=True)))[:, :, None] * np.eye(size)
        # A fit that has ended stays where it is, whatever the others do.
        square[~going] = weight[~going] = np.eye(size)
        aim = slopes.transpose(0, 2, 1) @ chosen[..., 0].T[:, :, None]
        trials = np.stack([best - np.linalg.solve(square + d * weight, aim)[..., 0] for d in DAMPING], axis=1)
        trials[~going] = best[~going][:, None]
        trials[:, :, :weights] = np.clip(trials[:, :, :weights], 1e-3, 0.999)
    return best


def refine(residuals: Callable[[np.ndarray], np.ndarray], start: np.ndarray, weights: int) -> np.ndarray:
    """``refine_all`` for one start; ``residuals`` maps a row of parameters each to a column of errors."""
    return refine_all(lambda rows: residuals(rows[0])[:, None], start[None], weights)[0]


def _candidates(weights: list[tuple], level: np.ndarray, trend: np.ndarray) -> np.ndarray:
    """All smoothing weights with the starting level and trend of one series (candidate, parameter) or of each in a block."""
    grid, starts = np.array(weights), np.stack([level, trend], axis=-1)
    shape = np.broadcast_shapes(starts.shape[:-1], grid.shape[:1])
    return np.concatenate([np.broadcast_to(part, (*shape, part.shape[-1])) for part in (grid, starts)], axis=-1)


def _chosen(candidates: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """The candidate with the least error, for each series."""
    return np.take_along_axis(candidates, np.argmin(errors, axis=-1)[..., None, None], axis=-2)[..., 0, :]


def _best_paths(run: Callable, grid: np.ndarray, weights: int, origins: list[int],
                known: np.ndarray | None = None) -> list[np.ndarray]:
    """Each origin's forecast by the parameters with the lowest error on the rows before it.

    These are the grid's, or those refined from its best on the rows before the first origin. In
    a block, ``known`` tells how many rows each series is fitted to.
    """
    until = origins[:1] if known is None else [int(known.max())]

    def residuals(rows: np.ndarray) -> np.ndarray:
        errors, _ = run(rows, until)
        if known is None:
            return errors
        # The first rows may only start the smoothing.
        row = np.arange(until[0] - len(errors), until[0])
        return np.where((row[:, None] < known)[..., None], errors, 0.0)

    best = _chosen(grid, (residuals(grid)**2).sum(axis=0))
    fitted = (refine if known is None else refine_all)(residuals, best, weights)
    errors, paths = run(np.concatenate([grid, fitted[..., None, :]], axis=-2), origins)
    totals = np.cumsum(errors**2, axis=0)
    skipped = origins[-1] - len(errors)
    return [_chosen(path, totals[origin - skipped - 1]) for origin, path in zip(origins, paths)]


def _refitted_paths(run: Callable, grid: np.ndarray, weights: int, origins: list[int]) -> list[np.ndarray]:
    """Like ``_best_paths`` for each origin alone, but the fits of all origins pass over the rows together."""
    errors, _ = run(grid, origins)
    skipped, fits = origins[-1] - len(errors), np.arange(len(origins))
    known = np.arange(len(errors))[:, None] < np.array(origins) - skipped
    best = grid[np.argmin(np.cumsum(errors**2, axis=0)[np.array(origins) - skipped - 1], axis=1)]

    def residuals(rows: np.ndarray) -> np.ndarray:
        found = run(rows.reshape(-1, rows.shape[2]), origins)[0].reshape(-1, *rows.shape[:2])
        return np.where(known[:, :, None], found, 0.0)

    both = np.stack([best, refine_all(residuals, best, weights)], axis=1)
    better = np.argmin((residuals(both) ** 2).sum(axis=0), axis=1)
    _, paths = run(both[fits, better], origins)
    return [path[fit] for fit, path in enumerate(paths)]


def _along_rows(values: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Values of consecutive rows, shaped to meet every series of ``y``."""
    return values.reshape(-1, *[1] * (y.ndim - 1))


def holt_winters_paths(y: np.ndarray, m: int, origins: list[int], horizon: int,
                       refit: bool = True, known: np.ndarray | None = None) -> list[np.ndarray]:
    """Additive Holt-Winters forecasts of ``horizon`` steps from each origin, in ascending order.

    An origin is the number of known rows, at least 2m; later rows don't affect its forecast.
    The trend starts from the means of the first two seasons, the season from the first
    season's deviations from that trend line, and the level at the line's end. Smoothing
    weights and the starting level and trend are then fitted to the known rows, for each origin
    or, without ``refit``, for the first one. ``y`` may hold a block of series, by (row, series),
    each fitted to its first ``known`` rows; forecasts are then by (series, step).
    """
    y = y[..., None]
    first, second = y[:m].mean(axis=0), y[m : 2 * m].mean(axis=0)
    slope = (second - first) / m
    line = first + slope * _along_rows(np.arange(m) - (m - 1) / 2, y)
    steps = np.arange(1, horizon + 1)

    def run(rows: np.ndarray, origins: list[int]) -> tuple[np.ndarray, list[np.ndarray]]:
        a, b, g, level, trend = np.moveaxis(rows, -1, 0)
        season = np.repeat(y[:m] - line, rows.shape[-2], axis=-1)
        errors, paths = np.empty((origins[-1] - m, *rows.shape[:-1])), []
        for t in range(m, origins[-1] + 1):
            if t in origins:
                paths.append(np.moveaxis(level + _along_rows(steps, y) * trend + season[(t + steps - 1) % m], 0, -1))
            if t == origins[-1]:
                break
            old = season[t % m]
            ahead = level + trend
            errors[t - m] = y[t] - ahead - old
            new_level = a * (y[t] - old) + (1 - a) * ahead
            season[t % m] = g * (y[t] - ahead) + (1 - g) * old
            level, trend = new_level, b * (new_level - level) + (1 - b) * trend
        return errors, paths

    grid = _candidates(list(itertools.product(ALPHAS, BETAS, GAMMAS)), line[-1], slope)
    if refit and known is None and len(origins) > 1:
        return _refitted_paths(run, grid, 3, origins)
    return _best_paths(run, grid, 3, origins, known)


def holt_winters_path(y: np.ndarray, m: int, horizon: int) -> np.ndarray:
    """Holt-Winters fitted on all of ``y`` (length >= 2m), forecasting ``horizon`` steps."""
    return holt_winters_paths(y, m, [len(y)], horizon)[0]


# Rows whose least-squares line starts the trend-only smoothing.
HOLT_START_ROWS = 13


def holt_linear_paths(y: np.ndarray, origins: list[int], horizon: int,
                      known: np.ndarray | None = None) -> list[np.ndarray]:
    """Holt's linear trend forecasts of ``horizon`` steps from each origin, in ascending order.

    Level and trend start from a least-squares line through the first known rows rather
    than the first difference, which on weekly counts is mostly noise and would be
    extrapolated over the whole test span. They are then fitted, along with the weights,
    to the rows before the first origin. ``y`` may hold a block of series as for ``holt_winters_paths``.
    """
    y, k = y[..., None], min(origins[0], HOLT_START_ROWS)
    slope, intercept = np.polyfit(np.arange(k, dtype=float), y[:k].reshape(k, -1), 1).reshape(2, *y.shape[1:])
    steps = np.arange(1, horizon + 1)

    def run(rows: np.ndarray, origins: list[int]) -> tuple[np.ndarray, list[np.ndarray]]:
        a, b, level, trend = np.moveaxis(rows, -1, 0)
        errors, paths = np.empty((origins[-1], *rows.shape[:-1])), []
        for t in range(origins[-1] + 1):
            if t in origins:
                paths.append(np.moveaxis(level + _along_rows(steps, y) * trend, 0, -1))
            if t == origins[-1]:
                break
            ahead = level + trend
            errors[t] = y[t] - ahead
            new_level = a * y[t] + (1 - a) * ahead
            level, trend = new_level, b * (new_level - level) + (1 - b) * trend
        return errors, paths

    grid = _candidates(list(itertools.product(ALPHAS, BETAS)), intercept - slope, slope)
    return _best_paths(run, grid, 2, origins, known)


def holt_linear_path(y: np.ndarray, horizon: int) -> np.ndarray:
    """Trend-only smoothing fitted on all of ``y`` (length >= 2), forecasting ``horizon`` steps."""
    return holt_linear_paths(y, [len(y)], horizon)[0]


def _fit_block(y: np.ndarray, lengths: np.ndarray, known: np.ndarray, season_length: int | None,
               one_step: bool) -> list[np.ndarray]:
    """Test-span forecasts of each series in a block, with a season or by trend alone.

    A series has its own number of rows and of ``known`` ones; what ``y`` holds after them doesn't matter.
    """
    first = int(known.min())
    origins = list(range(first, int(lengths.max()))) if one_step else sorted(set(known.tolist()))
    horizon = 1 if one_step else int((lengths - known).max())
    if season_length:
        paths = holt_winters_paths(y, season_length, origins, horizon, refit=False, known=known)
    else:
        paths = holt_linear_paths(y, origins, horizon, known)
    if one_step:
        ahead = np.concatenate(paths, axis=-1)
        return [ahead[i, start - first : end - first] for i, (start, end) in enumerate(zip(known, lengths))]
    return [paths[origins.index(start)][i, : end - start] for i, (start, end) in enumerate(zip(known, lengths))]


def _fit_batch(batch: pa.RecordBatch, season_length: int, trend_only: bool, one_step: bool) -> pa.RecordBatch:
    """The batch's series with their method and forecasts."""
    ends, values = batch["y"].offsets.to_numpy()[1:], batch["y"].values.to_numpy(zero_copy_only=False).astype(float)
    starts, known = batch["y"].offsets.to_numpy()[:-1], batch["train_size"].to_numpy()
    lengths, seasonal = ends - starts, (known >= 2 * season_length) & (not trend_only)
    forecasts = [np.empty(0)] * len(lengths)
    for season, chosen in ((season_length, seasonal), (None, ~seasonal)):
        alike = np.flatnonzero(chosen)
        alike = alike[np.argsort(lengths[alike], kind="stable")]
        for at in range(0, len(alike), BLOCK):
            block = alike[at : at + BLOCK]
            rows = np.minimum(np.arange(lengths[block].max())[:, None], lengths[block] - 1)
            found = _fit_block(values[starts[block] + rows], lengths[block], known[block], season, one_step)
            for series, forecast in zip(block.tolist(), found):
                forecasts[series] = np.maximum(forecast, 0.0)
    methods = pa.array(np.where(seasonal, "seasonal", "trend"), pa.string())
    columns = [*batch.columns, methods, pa.array(forecasts, pa.list_(pa.float64()))]
    return pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "method", "forecast"])


def _smoothable(weekly: DataFrame, min_weeks: int, season_length: int, train_frac: float,
                min_train: int, target: str) -> DataFrame:
    pos = with_positions(spread_series(weekly)).where((F.col("_n") >= min_weeks) & (F.col("_n") >= season_length + 8))
    return pos.select(
        *SERIES_KEYS, "week_start", "row_no", F.col(target).alias("y"),
        train_size_expr(F.col("_n"), train_frac, min_train).alias("train_size"),
    )


def _grouped_fit(rows: DataFrame, season_length: int, trend_only: bool, one_step: bool = False) -> DataFrame:
    series = packed_series(rows.withColumn("y", F.col("y").cast("long")), "row_no", "week_start", "y").drop("row_no")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_fit_batch(batch, season_length, trend_only, one_step) for batch in batches)

    fitted = series.mapInArrow(
        fit, "product_id string, region string, train_size int, week_start array<date>, y array<bigint>, "
             "method string, forecast array<double>")
    return tested_weeks(fitted, ["week_start", "y"], ["forecast"]).select(
        *SERIES_KEYS, "week_start", F.lit(HOLT_WINTERS).alias("model"), "method", "step", "train_size",
        F.col("y").alias("actual"), "forecast")


def holt_winters_forecast(weekly: DataFrame, min_weeks: int = 20, season_length: int = 52,
                          train_frac: float = 0.75, min_train: int = 56,
                          target: str = "total_quantity") -> DataFrame:
    """Holt-Winters test-span forecasts for every eligible series, with the method used.

    Long enough series are smoothed in the grouped map (seasonal or trend-only);
    shorter ones get the flat fallback, computed with window functions.
    """
    rows = _smoothable(weekly, min_weeks, season_length, train_frac, min_train, target)
    fitted = _grouped_fit(rows, season_length, trend_only=False)
    flat = short_series_fallback(weekly, min_weeks, season_length, train_frac, min_train, target)
    return fitted.unionByName(flat)


def holt_winters_one_step(weekly: DataFrame, min_weeks: int = 20, season_length: int = 52,
                          train_frac: float = 0.75, min_train: int = 56,
                          target: str = "total_quantity") -> DataFrame:
    """Each test week of a long enough series forecast from all the weeks before it."""
    rows = _smoothable(weekly, min_weeks, season_length, train_frac, min_train, target)
    return _grouped_fit(rows, season_length, trend_only=False, one_step=True)


def holt_linear_forecast(weekly: DataFrame, min_weeks: int = 20, season_length: int = 52,
                         train_frac: float = 0.75, min_train: int = 56,
                         target: str = "total_quantity") -> DataFrame:
    """Trend-only smoothing forecasts for every series long enough to smooth."""
    rows = _smoothable(weekly, min_weeks, season_length, train_frac, min_train, target)
    return _grouped_fit(rows, season_length, trend_only=True)
