"""Jobs without a SQL statement of their result checked against plain-Python versions on the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from driverlens.plans import economy

FOLDERS = ["sf0.01", "odd"]


def _pdf(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _melt(folder: str) -> list[tuple]:
    wide = _pdf(folder, "balances_wide")
    cols = [c for c in wide.columns if re.fullmatch(r"d_\d{4}_\d{2}_\d{2}", c) and wide[c].notna().any()]
    out = []
    for _, row in wide.iterrows():
        for c in cols:
            v = row[c]
            out.append((row["label"], dt.date(int(c[2:6]), int(c[7:9]), int(c[10:12])), None if pd.isna(v) else float(v)))
    return out


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_melt_balances(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = sorted((tuple(r) for r in economy.melt_balances(spark, folder).collect()), key=repr)
    assert got == sorted(_melt(folder), key=repr)


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("direction", ["nearest", "backward"])
def test_balances_asof(spark, data_root, folder_name, direction):
    folder = os.path.join(data_root, folder_name)
    obs = _melt(folder)
    months = _pdf(folder, "responses")[["year", "month"]].drop_duplicates()
    expected = {}
    for y, m in months.itertuples(index=False):
        target = dt.date(int(y), int(m), 1)
        for param in {o[0] for o in obs}:
            cands = [o for o in obs if o[0] == param]
            if direction == "backward":
                cands = [o for o in cands if o[1] <= target]
                best = max(cands, key=lambda o: o[1]) if cands else None
            else:
                best = min(cands, key=lambda o: (abs((o[1] - target).days), o[1])) if cands else None
            if best is None:
                expected[(int(y), int(m), param)] = (None, set([None]))
            else:
                values = {o[2] for o in cands if o[1] == best[1]}
                expected[(int(y), int(m), param)] = (best[1], values)
    job = economy.balances_asof_nearest if direction == "nearest" else economy.balances_asof_backward
    got = job(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        date, values = expected[(r["year"], r["month"], r["param"])]
        assert r["obs_date"] == date
        assert r["value"] in values


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_feature_labels(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = {r["param"]: r["label"] for r in economy.feature_labels(spark, folder).collect()}
    for param, label in got.items():
        want = re.sub(r"\s+", " ", param.strip().replace("/", "÷").replace("\\", "÷"))[:120]
        assert label == want


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_prices_by_region(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    cells = _pdf(folder, "price_sheets")
    cells = cells[cells["sheet"].str.fullmatch(r"\d{2}\(\d{4}\)") & (cells["row_no"] >= 7) & cells["c0"].notna()]
    cells = cells[cells["c0"].str.strip() != ""]
    num = lambda v: None if v is None or pd.isna(v) else float(str(v).replace(" ", "").replace(" ", "").replace(",", "."))
    prices = [(int(s[3:7]), int(s[:2]), int(r), n, num(c2)) for s, r, n, c2 in cells[["sheet", "row_no", "c1", "c2"]].itertuples(index=False)]
    aliases = _pdf(folder, "region_aliases")
    by_year = {(a.name, int(a.year)): a.alias for a in aliases.itertuples() if not pd.isna(a.year)}
    any_year = {a.name: a.alias for a in aliases.itertuples() if pd.isna(a.year)}
    by_period: dict[tuple[int, int], list] = {}
    for row in prices:
        by_period.setdefault((row[0], row[1]), []).append(row)
    got = economy.prices_by_region(spark, folder).collect()
    for r in got:
        state = r["state"]
        if state is None:
            assert r["cpi"] is None and r["matched_name"] is None
            continue
        name = by_year.get((state, r["year"]), any_year.get(state, state))
        assert r["matched_name"] == name
        same = by_period.get((r["year"], r["month"]), [])
        first = sorted(p for p in same if p[3] is not None and p[3].strip() == name)
        second = sorted(p for p in same if p[3] is not None and " ".join(p[3].split()) == name)
        pick = (first or second or [None])[0]
        want = None if pick is None else pick[4]
        assert r["cpi"] == pytest.approx(want) if want is not None else r["cpi"] is None


def test_month_dimension_fan_out(spark, sf001):
    from driverlens.plans import macro

    series = macro.macro_month_series(spark, sf001).collect()
    dim = macro.macro_month_table(spark, sf001).collect()
    per_month: dict = {}
    for r in dim:
        per_month[r["month"]] = per_month.get(r["month"], 0) + 1
    counts: dict = {}
    for r in series:
        counts.setdefault(r["series"], {}).setdefault(r["month"], 0)
        counts[r["series"]][r["month"]] += 1
    pmi = {r["month"]: 0 for r in macro.pmi_outer_align(spark, sf001).collect()}
    for r in macro.pmi_outer_align(spark, sf001).collect():
        pmi[r["month"]] += 1
    for month, n in per_month.items():
        want = 1
        for name in ("m2", "unemp_rate", "real_income_index", "ipi_index", "trade_export"):
            want *= max(1, counts.get(name, {}).get(month, 0))
        want *= max(1, pmi.get(month, 0))
        assert n == want, month
    assert None not in per_month
