"""Test models and estimators against brute-force results, ground truth or held-out data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake import Landing
from fundlake.analytics.queries import premium_quantiles
from fundlake.counting import materialize_with_metrics
from fundlake.models import matrices, peers, queries
from fundlake.models.anomalies import rank_anomalies
from fundlake.models.categories import predict_categories
from fundlake.models.imputation import impute_amounts
from fundlake.models.market_factor import factor_loadings
from fundlake.models.segments import FEATURES, ClusteringError, segment_funds
from fundlake.models.similarity import best_matching_index, group_correlated_funds
from fundlake.models.tiles import (
    BLOCK_SIZE,
    packed,
    self_join_tiles,
    deduplicate_series,
)
from fundlake.reports.queries import feed_distinct_counts, spike_tolerant_cleaning
from fundlake.reports.turnover import estimate_distinct_counts
from fundlake.schemas import ETF_DAILY, ETF_NAV, INDEX_DAILY, LANDING_SCHEMAS
from fundlake.scratch import ScratchDir
from fundlake.session import create_local_df
from fundlake.sources.classification import UNCLASSIFIED
from tests.feeds import make_bar
from tests.support import rows, run_sql_file, table_rows

DAYS = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(150)]


@pytest.fixture(params=["sample", "odd_market"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def changes() -> pd.DataFrame:
    """Daily returns by date and symbol: duplicate, chain-correlated, weakly correlated, constant and short series."""
    rng = np.random.default_rng(0)
    factor_a, factor_b, factor_c = rng.normal(size=(3, len(DAYS)))
    series = {f"copy{n}": factor_c for n in range(8)}
    series |= {
        f"chain{n * 5 % 7}": np.cos(n / 4) * factor_a + np.sin(n / 4) * factor_b
        for n in range(7)
    }
    series |= {f"lone{n}": rng.normal(size=len(DAYS)) + factor_a / 2 for n in range(5)}
    returns = pd.DataFrame(series, index=DAYS).mask(
        rng.random((len(DAYS), len(series))) < 0.1
    )
    returns["flat"] = 0.1
    returns["flat at first"] = np.where(np.arange(len(DAYS)) < 50, 0.3, factor_b + 5)
    returns["early"], returns["too short"] = (
        pd.Series(factor_c[:length], DAYS[:length]) for length in (50, 39)
    )
    return returns


def make_bars_df(spark, returns: pd.DataFrame):
    records = [
        make_bar(
            symbol,
            day,
            pct_chg=None if np.isnan(pct_chg) else pct_chg,
            volume=200 if symbol in ("copy3", "copy5") else 100,
        )
        for symbol, series in returns.items()
        for day, pct_chg in series.items()
    ]
    return table_rows(spark, ETF_DAILY, *records)


def load_returns(folder: str) -> pd.DataFrame:
    return (
        run_sql_file(folder, "snapshot_bars")
        .to_pandas()
        .pivot(index="date", columns="symbol", values="pct_chg")
    )


def correlation(x: pd.Series, y: pd.Series) -> tuple[float, int] | None:
    overlap = pd.concat([x, y], axis=1).dropna().to_numpy()
    is_valid = len(overlap) >= 40 and np.ptp(overlap, axis=0).all()
    return (round(np.corrcoef(overlap.T)[0, 1], 11), len(overlap)) if is_valid else None


def pairwise_correlations(
    returns: pd.DataFrame,
) -> dict[tuple[str, str], tuple[float, int]]:
    pairs = {
        (a, b): correlation(returns[a], returns[b])
        for a in returns
        for b in returns
        if a != b
    }
    return {pair: result for pair, result in pairs.items() if result}


def expected_groups(returns: pd.DataFrame) -> list[tuple]:
    groups = {symbol: {symbol} for symbol in returns}
    for (a, b), (corr, _) in pairwise_correlations(returns).items():
        if corr >= 0.95:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted((symbol, min(group), len(group)) for symbol, group in groups.items())


def expected_peers(returns: pd.DataFrame) -> list[tuple]:
    pairs = pairwise_correlations(returns)
    expected = []
    for symbol in sorted(returns):
        ranked = sorted(
            (-corr, peer, num_days)
            for (fund, peer), (corr, num_days) in pairs.items()
            if fund == symbol
        )
        expected += [
            (symbol, rank, peer, pytest.approx(-neg_corr), num_days)
            for rank, (neg_corr, peer, num_days) in enumerate(ranked[:5], 1)
        ]
    return expected


def test_correlated_groups_are_transitive_across_tiles(spark, changes):
    groups = rows(group_correlated_funds(make_bars_df(spark, changes), block_size=4))
    assert [row[:3] for row in groups] == expected_groups(changes)
    assert {("chain0", 7, "chain0"), ("copy0", 9, "copy3")} <= {
        row[1:] for row in groups
    }


def test_groups_identical_funds_and_skips_non_overlapping_pairs(spark, changes):
    base_returns = changes.lone0.fillna(0)
    returns = pd.DataFrame(
        {
            "a": base_returns,
            "b": base_returns,
            "flat a": changes.flat,
            "flat b": changes.flat,
        }
    )
    returns["early"], returns["late"] = changes.lone1[:60], changes.lone2[90:]
    assert [
        row[:3]
        for row in rows(
            group_correlated_funds(make_bars_df(spark, returns), block_size=1)
        )
    ] == expected_groups(returns)

    series_df, _ = deduplicate_series(packed(make_bars_df(spark, returns), "pct_chg"))
    tiles = (
        self_join_tiles(series_df, block_size=1)
        .agg({"symbol": "collect_list"})
        .collect()
    )
    assert sorted(sorted(tile[-1]) for tile in tiles if len(tile[-1]) > 1) == [
        ["a", "early"],
        ["a", "late"],
    ]


def test_peer_search_handles_duplicate_constant_and_short_series(spark, changes):
    assert rows(
        peers.find_nearest_peers(make_bars_df(spark, changes))
    ) == expected_peers(changes)


@pytest.mark.parametrize(
    ("funds", "noise", "places", "block_size"),
    [(600, 0.1, 2, 30), (3000, 1.0, 5, BLOCK_SIZE)],
)
def test_peer_search_reaches_90_percent_recall_at_scale(
    spark, funds, noise, places, block_size
):
    """A third of the funds are near-duplicates of one series. The rest form clusters of about seven."""
    rng = np.random.default_rng(0)
    is_near_duplicate = np.arange(funds) < funds // 3
    cluster_returns = rng.normal(size=(60, funds // 10))[
        :, np.where(is_near_duplicate, 0, rng.integers(1, funds // 10, funds))
    ]
    values = cluster_returns + rng.normal(size=cluster_returns.shape) * np.where(
        is_near_duplicate, 0.01, noise
    )
    returns = (
        pd.DataFrame(values, DAYS[:60])
        .add_prefix("fund")
        .mask(rng.random(values.shape) < 0.05)
    )
    bars_df = spark.createDataFrame(
        pa.table(
            returns.stack().rename_axis(["date", "symbol"]).reset_index(name="pct_chg")
        )
    )

    actual = peers.find_nearest_peers(bars_df, places, block_size).toPandas()
    exact_corr = returns.corr(min_periods=40).mask(np.eye(funds, dtype=bool))
    assert len(actual) == funds * places
    assert np.allclose(
        actual.correlation,
        [exact_corr.at[pair] for pair in zip(actual.symbol, actual.peer)],
    )
    top_k_cutoff = exact_corr.apply(lambda fund: fund.nlargest(places).min())
    assert (actual.correlation >= actual.symbol.map(top_k_cutoff) - 0.001).mean() >= 0.9


def test_peer_search_handles_large_clusters_split_by_initial_ordering(spark):
    """Each part of a split cluster has enough funds to fill the top k, which can hide better peers elsewhere."""
    num_funds = 1000
    num_days = len(DAYS)
    rng = np.random.default_rng(0)
    cluster_returns = rng.normal(size=(num_funds // 25, num_days))[
        rng.integers(num_funds // 25, size=num_funds)
    ]
    values = cluster_returns + 0.2 * rng.normal(size=cluster_returns.shape)
    symbols = np.arange(num_funds).astype(str)
    dates = np.datetime64(DAYS[0]) + np.arange(num_days)
    bars = pa.table(
        {
            "symbol": symbols.repeat(num_days),
            "date": np.tile(dates, num_funds),
            "pct_chg": values.ravel(),
        }
    )

    actual = peers.find_nearest_peers(
        spark.createDataFrame(bars), block_size=100
    ).toPandas()
    z_scores = (values - values.mean(axis=1, keepdims=True)) / values.std(
        axis=1, keepdims=True
    )
    # Each fund's best match is itself, so its fifth peer has the sixth-highest correlation.
    top_k_cutoff = np.concatenate(
        [
            np.sort(chunk @ z_scores.T)[:, -6] / num_days
            for chunk in np.split(z_scores, 20)
        ]
    )
    assert len(actual) == num_funds * 5
    assert (
        actual.correlation >= top_k_cutoff[actual.symbol.astype(int)] - 0.001
    ).mean() >= 0.9


def test_returns_span_missing_values_in_either_series():
    rng = np.random.default_rng(0)
    levels = pd.DataFrame(1 + rng.random((150, 9))).mask(
        rng.random((150, 9)) < np.arange(9) / 16
    )
    corr_matrix, overlap_days = matrices.return_correlations(
        levels.T.to_numpy()[::2], levels.T.to_numpy()[1::2], 40
    )
    for (row, column), corr in np.ndenumerate(corr_matrix):
        returns = levels[[2 * row, 2 * column + 1]].dropna().pct_change()
        assert overlap_days[row, column] == len(returns) - 1
        assert corr == pytest.approx(
            returns.corr(min_periods=40).iat[0, 1], nan_ok=True
        )


def test_groups_and_peers_of_stored_bars_match_brute_force(spark, folder):
    returns = load_returns(folder)
    assert rows(
        queries.fund_twin_groups(spark, folder).drop("most_traded")
    ) == expected_groups(returns)
    assert rows(queries.correlated_peers(spark, folder)) == expected_peers(returns)


def test_correlation_is_numerically_stable_with_large_offset_on_overlapping_days():
    noise = np.random.default_rng(0).normal(size=50)
    left = np.concatenate([1e6 + noise / 1000, np.zeros(60)])[None]
    right = np.concatenate([noise, np.full(60, np.nan)])[None]
    assert matrices.correlations(left, right, 40)[0] == pytest.approx(1, abs=1e-9)


def test_index_matching_breaks_ties_by_symbol_and_skips_constant_series(spark):
    levels = 10 + np.random.default_rng(0).random(41)
    funds = {"follows": levels, "flat": np.ones(41), "short": levels[:40]}
    indices = {"c": levels, "b": levels, "a": np.ones(41)}
    navs = [
        {"symbol": name, "date": day, "acc_nav": level}
        for name in funds
        for day, level in zip(DAYS, funds[name])
    ]
    closes = [
        make_bar(name, day, level)
        for name in indices
        for day, level in zip(DAYS, indices[name])
    ]
    matches_df = best_matching_index(
        table_rows(spark, ETF_NAV, *navs),
        table_rows(spark, INDEX_DAILY, *closes),
        block_size=1,
    )
    assert rows(matches_df) == [("follows", "b", 1.0, 40)]


def assert_first_component(loadings_df, returns: pd.DataFrame) -> None:
    eligible = returns.loc[:, returns.count() >= 40].sort_index(axis=1)
    _, singular_values, components = np.linalg.svd(
        (eligible - eligible.mean()).fillna(0), full_matrices=False
    )
    symbols, loadings, variance_ratios = zip(*rows(loadings_df))
    assert list(symbols) == list(eligible)
    assert (
        np.linalg.norm(loadings - components[0] * np.sign(components[0].sum())) < 1e-5
    )
    assert variance_ratios == pytest.approx(
        [singular_values[0] ** 2 / (singular_values**2).sum()] * len(variance_ratios)
    )


def test_loadings_of_stored_bars_match_svd(spark, folder):
    assert_first_component(
        queries.market_factor_loadings(spark, folder), load_returns(folder)
    )


def test_loadings_converge_without_a_dominant_factor(spark):
    noise = pd.DataFrame(
        np.random.default_rng(1).normal(size=(len(DAYS), 120)), DAYS
    ).add_prefix("fund")
    assert_first_component(factor_loadings(make_bars_df(spark, noise)), noise)


def test_constant_returns_produce_no_loadings(spark, changes):
    assert (
        rows(factor_loadings(make_bars_df(spark, changes[["flat", "too short"]]))) == []
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_category_prediction_beats_majority_class_baseline(spark, data_root, scale):
    landing = Landing(spark, str(data_root / scale))
    predictions = predict_categories(
        landing.stored_bars, landing.stored_nav, landing.classification
    )
    funds = predictions.rows.toPandas().sort_values("symbol")
    labelled = funds.dropna(subset="known_type")
    train = funds.query("role == 'train'")
    test = funds.query("role == 'test'")

    assert len(funds) == (load_returns(landing.folder).count() >= 40).sum()
    assert list(test.symbol) == list(labelled.symbol[4::5])
    assert set(funds.predicted_type) <= set(train.known_type)
    assert funds.confidence.between(0, 1).all()
    for subset in (labelled, test) if len(test) >= 10 else (labelled,):
        accuracy = (subset.predicted_type == subset.known_type).mean()
        assert (
            accuracy == 1
            or accuracy > (subset.known_type == train.known_type.mode()[0]).mean() + 0.3
        )
    if len(test):
        assert predictions.test_accuracy == pytest.approx(
            (test.predicted_type == test.known_type).mean()
        )


def test_category_prediction_works_after_session_observes_write_metrics(
    spark, data_root
):
    materialize_with_metrics(
        spark.range(1), ScratchDir(spark), F.expr("count(*) AS written")
    )
    landing = Landing(spark, str(data_root / "sf0.001"))
    predictions_df = predict_categories(
        landing.stored_bars, landing.stored_nav, landing.classification
    ).rows
    assert (
        predictions_df.where("predicted_type IS NOT NULL").count()
        == predictions_df.count()
        > 0
    )


def test_category_prediction_learns_from_correlated_returns_without_label_leakage(
    spark,
):
    rng = np.random.default_rng(0)
    factors = rng.normal(size=(60, 3))
    returns = pd.DataFrame(
        {f"fund{n:02}": factors[:, n % 3] + rng.normal(0, 0.4, 60) for n in range(21)},
        DAYS[:60],
    )
    # The three held-out funds have a label absent from the training set. The last six funds are unlabelled.
    labels = {
        symbol: "held out" if n % 5 == 4 else f"type{n % 3}"
        for n, symbol in enumerate(returns.columns[:15])
    }
    entries = [
        (position, label, [{"code": symbol}])
        for position, (symbol, label) in enumerate(labels.items())
    ]
    bars_df = make_bars_df(spark, returns.mask(rng.random(returns.shape) < 0.1))

    result = predict_categories(
        bars_df,
        table_rows(spark, ETF_NAV),
        create_local_df(spark, entries, LANDING_SCHEMAS["classification"]),
    )
    assert rows(result.rows, "symbol", "predicted_type") == [
        (symbol, f"type{n % 3}") for n, symbol in enumerate(returns)
    ]
    assert (result.test_funds, result.test_accuracy) == (3, 0.0)


@pytest.mark.parametrize(
    ("codes", "suggested"), [([], (None, None)), (["copy0"], ("only", 1.0))]
)
def test_category_prediction_is_constant_with_fewer_than_two_classes(
    spark, changes, codes, suggested
):
    classification_df = create_local_df(
        spark,
        [(0, "only", [{"code": code} for code in codes])],
        LANDING_SCHEMAS["classification"],
    )
    result = predict_categories(
        make_bars_df(spark, changes[["copy0", "lone0"]]),
        table_rows(spark, ETF_NAV),
        classification_df,
    )
    assert rows(result.rows, "predicted_type", "confidence") == [suggested] * 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_funds_are_assigned_to_nearest_centroid(
    spark, data_root, scale
):
    funds = (
        queries.cluster_funds(spark, str(data_root / scale))
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    bars = (
        run_sql_file(str(data_root / scale), "snapshot_bars")
        .to_pandas()
        .eval("value = volume * close\nidle = volume == 0")
    )
    by_fund = (
        bars.groupby("symbol")
        .filter(lambda fund: fund.pct_chg.count() >= 40)
        .groupby("symbol")
    )
    features = funds[list(FEATURES)]
    assert np.allclose(
        features,
        pd.concat(
            [
                by_fund.pct_chg.std(),
                np.log1p(by_fund.value.mean()),
                by_fund.idle.mean(),
            ],
            axis=1,
        ),
    )

    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = points.groupby(funds.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(funds)), funds.cluster]
    assert list(centroids.index) == list(range(min(4, len(funds))))
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.6 * (points**2).sum().sum()


def test_cluster_count_is_capped_by_distinct_funds(spark, changes):
    returns = pd.DataFrame({"a": changes.flat, "b": changes.flat, "c": changes.lone0})
    assert rows(segment_funds(make_bars_df(spark, returns)), "symbol", "cluster") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_clustering_raises_when_spread_exceeds_threshold(spark, changes, monkeypatch):
    monkeypatch.setattr("fundlake.models.segments._ACCEPTABLE_SPREAD", 0.0)
    monkeypatch.setattr("fundlake.models.segments._MAX_STARTS", 1)
    with pytest.raises(ClusteringError):
        segment_funds(make_bars_df(spark, changes))


def test_imputation_beats_volume_times_close_on_held_out_bars(spark, sample):
    bars = run_sql_file(sample, "snapshot_bars").to_pandas().query("volume > 0")
    predictions = (
        queries.impute_missing_amounts(spark, sample)
        .toPandas()
        .merge(bars, on=["date", "symbol"], suffixes=("", "_stored"))
    )
    test = predictions.query("role == 'test'")
    imputed = predictions.query("role == 'impute'")
    assert (
        len(test)
        == ((bars.amount > 0) & (pd.to_datetime(bars.date).dt.day % 5 == 0)).sum()
    )
    assert (
        len(imputed)
        == (bars.amount.fillna(0) == 0).sum()
        == imputed.amount.isna().sum()
    )
    assert predictions.predicted_amount.between(0, np.inf, inclusive="neither").all()
    error = (test.predicted_amount / test.amount - 1).abs().median()
    assert error < min(
        0.01, (test.volume * test.close / test.amount - 1).abs().median()
    )


def test_imputation_learns_unit_scale_and_ignores_outliers_and_held_out_amounts(spark):
    def predict_amounts(held_out_factor: float) -> list[tuple]:
        records = [make_bar("unknown", DAYS[0], high=4.4)]
        for i, day in enumerate(DAYS):
            high = 4 + i % 7 / 10
            error_factor = (
                held_out_factor if day.day % 5 == 0 else 100 if i % 20 == 1 else 1
            )
            records.append(
                make_bar(
                    "known",
                    day,
                    high=high,
                    amount=100 * 100 * np.sqrt(4 * high) * error_factor,
                )
            )
        return rows(
            impute_amounts(table_rows(spark, ETF_DAILY, *records)).rows,
            "symbol",
            "date",
            "predicted_amount",
        )

    predictions = predict_amounts(1)
    assert predictions[-1] == (
        "unknown",
        DAYS[0],
        pytest.approx(100 * 100 * np.sqrt(4 * 4.4), rel=1e-4),
    )
    assert predict_amounts(1.2) == predictions


def test_imputation_fits_on_two_bars_and_counts_excluded_outlier(spark):
    training_bars = [
        make_bar("a", day, amount=value)
        for day, value in zip(DAYS, (440.0, 440.0, 44_000.0))
    ]
    result = impute_amounts(
        table_rows(spark, ETF_DAILY, *training_bars, make_bar("b", DAYS[0]))
    )
    assert (rows(result.rows, "predicted_amount"), result.left_out) == (
        [(pytest.approx(440),)],
        1,
    )


def test_imputation_without_any_known_amount(spark):
    result = impute_amounts(
        table_rows(
            spark, ETF_DAILY, make_bar("a", DAYS[0]), make_bar("a", DAYS[1], volume=0)
        )
    )
    assert rows(result.rows) == [(DAYS[0], "a", "impute", None, 400.0)]


def test_injected_anomalies_rank_above_market_crash_split_and_rally(spark):
    rng = np.random.default_rng(0)
    market = np.cumprod(1 + rng.normal(0, 0.005, 80))
    market[20] *= 0.91
    bars, navs = {}, {}
    for fund in range(12):
        prices = (
            market
            * (1 + rng.normal(0, 0.001, 80))
            * np.where((np.arange(80) >= 60) & (fund == 0), 2, 4)
        )
        if fund == 6:
            prices *= 1.09 ** np.clip(np.arange(80) - 33, 0, 3)
        for day, price in enumerate(prices):
            bars[fund, day] = make_bar(
                f"5100{fund:02}.SH", DAYS[day], price, amount=100 * price
            )
            navs[fund, day] = {
                "date": DAYS[day],
                "symbol": f"5100{fund:02}.SH",
                "nav": price,
            }
    bars[1, 30]["amount"] *= 100
    navs[2, 40]["nav"] /= 10
    bars[3, 50]["high"] *= 1.5
    bars[4, 70] = make_bar("510004.SH", DAYS[70], bars[4, 70]["close"] * 1.09)
    del navs[4, 70]
    bars[5, 10]["low"] = -1.0

    ranked_df = rank_anomalies(
        table_rows(spark, ETF_DAILY, *bars.values()),
        table_rows(spark, ETF_NAV, *navs.values()),
    )
    actual = rows(ranked_df, "place", "table_name", "symbol", "date", "score")
    assert [row[0] for row in actual] == list(range(1, len(bars) + len(navs)))
    assert [row[1:4] for row in actual[:4]] == [
        ("etf_daily", "510001.SH", DAYS[30]),
        ("etf_nav", "510002.SH", DAYS[40]),
        ("etf_daily", "510003.SH", DAYS[50]),
        ("etf_daily", "510004.SH", DAYS[70]),
    ]
    assert actual[4][-1] < 5 < actual[3][-1]


def test_edge_case_rows_get_finite_scores_and_unique_ranks(spark, odd_market):
    scores = (
        queries.bar_anomaly_scores(spark, odd_market).toPandas().sort_values("place")
    )
    audit = run_sql_file(odd_market, "stored_rule_audit").to_pandas()
    valid_row_count = (audit.bars - audit.rule_breaks).sum() + len(
        run_sql_file(odd_market, "snapshot_navs")
    )
    assert list(scores.place) == list(range(1, valid_row_count + 1))
    assert np.isfinite(scores.score).all()
    assert scores.score.is_monotonic_decreasing


def test_spike_tolerant_cleaning_matches_sequential_reference(spark, folder):
    bars = (
        run_sql_file(folder, "quote_bars")
        .to_pandas()
        .query("is_fund and not daily and fq_type == '' and close > 0")
    )
    bars = (
        bars.dropna(subset="date")
        .sort_values(["seq", "pos"])
        .drop_duplicates(["code", "date"], keep="last")
    )
    expected = []
    for code, series in (
        bars[bars.date >= date(2016, 1, 1)].sort_values("date").groupby("code")
    ):
        limit, last_valid_close, prev_close = (
            20.5 if code[:2] in ("15", "58") else 10.5,
            None,
            None,
        )
        for day, close in zip(series.date, series.close):
            is_valid = last_valid_close is None or any(
                abs(np.round((close / ref_close - 1) * 100, 4)) <= limit
                for ref_close in (last_valid_close, prev_close)
            )
            expected.append((code, day, close, last_valid_close, is_valid))
            last_valid_close, prev_close = (
                close if is_valid else last_valid_close
            ), close
    assert rows(spike_tolerant_cleaning(spark, folder)) == expected


def test_premium_quantiles_are_within_rank_error_bound(spark, folder):
    rates = (
        run_sql_file(folder, "stored_premiums")
        .to_pandas()
        .merge(run_sql_file(folder, "flatten_classification").to_pandas(), how="left")
    )
    groups = rates.groupby(
        [rates.etf_type.fillna(UNCLASSIFIED), pd.to_datetime(rates.date).dt.year]
    ).premium_rate
    actual = rows(premium_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [(*key, len(group)) for key, group in groups]
    for row, (_, group) in zip(actual, groups):
        tolerance = 0.001 * len(group) + 1
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[3:]):
            assert (
                (group < estimate).sum() + 1 - tolerance
                <= quantile * len(group)
                <= (group <= estimate).sum() + tolerance
            )
            assert estimate in group.to_numpy()


def test_distinct_counts_of_a_small_feed_are_exact(spark, odd_market):
    exact_counts = run_sql_file(odd_market, "exact_feed_counts").to_pylist()
    assert rows(feed_distinct_counts(spark, odd_market)) == sorted(
        tuple(row.values()) for row in exact_counts
    )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    feed_df = spark.range(200_000).selectExpr(
        "string(id DIV 50) AS code", "DATE '2026-01-01' + int(id % 50) AS date"
    )
    estimates = rows(estimate_distinct_counts(feed_df), "period", "codes", "bars")
    assert estimates == rows(
        estimate_distinct_counts(feed_df.union(feed_df.sample(0.5, 1)).repartition(3)),
        "period",
        "codes",
        "bars",
    )
    assert [bar_count for _, _, bar_count in estimates] == pytest.approx(
        [200_000, 124_000, 76_000, 200_000], rel=0.03
    )
