"""Check statistics on small synthetic datasets against hand-calculated values."""

import math
from datetime import date

from rollcall import models, reports
from rollcall.operators.jackknife import ratio_with_error, total_with_error
from rollcall.sources.inputs import DELIVERY_DATE
from tests.helpers import assert_same_rows, day, make_dataframe
from tests.made_up import write_tables


def write_desktop_source(source_dir, **day_offsets_by_client):
    rows = [
        {DELIVERY_DATE: day(offset), "client_id": client_id}
        for client_id, offsets in day_offsets_by_client.items()
        for offset in offsets
    ]
    return write_tables(source_dir, {"desktop_daily": rows})


def test_jackknife_total(spark):
    # For bucket values 1, 2, 3 and 0, the scaled leave-one-out totals are 20/3, 16/3, 12/3 and 24/3.
    # Their squared deviations from 6 sum to 80/9, and the variance is 3/4 of that.
    df = make_dataframe(
        spark, "key INT, n LONG", [(0, 1), (0, 2), (0, 3), *[(1, 5)] * 4]
    )
    result_df = total_with_error(df, ["key"], "n", buckets=4)
    assert_same_rows(result_df, [(0, math.sqrt(20 / 3), 6), (1, 0.0, 20)])


def test_jackknife_ratio(spark):
    # For buckets 1/2, 3/4 and an empty one, the leave-one-out ratios are 27/36, 18/36 and 24/36.
    # Their mean is 23/36, the squared deviations sum to 42/36^2, and the variance is 2/3 of that.
    df = make_dataframe(
        spark, "key INT, part LONG, whole LONG", [(0, 1, 2), (0, 3, 4), (1, 1, 4)]
    )
    result_df = ratio_with_error(df, ["key"], "part", "whole", buckets=3)
    assert_same_rows(
        result_df, [(0, 4 / 6, math.sqrt(28) / 36, 4, 6), (1, 0.25, None, 1, 4)]
    )


def test_survival_curve(spark, tmp_path):
    # The cohort is clients first seen on days 28 to 72. A lapse is observed if it starts by day 72.
    source = write_desktop_source(
        tmp_path,
        too_old=[0, 100],
        too_new=[73],
        lapses_at_0=[28],
        lapses_at_0_and_returns=[30, 59],
        censored_at_2=[70, 90],
        lapses_at_28=[30, 58],
        censored_at_32=[40, 60, 80],
    )
    result_df = reports.desktop_survival_curve(spark, source)
    assert_same_rows(result_df, [(None, 0, 5, 2, 3 / 5), (None, 28, 2, 1, 3 / 5 / 2)])


def test_growth_accounting(spark, tmp_path):
    source = write_desktop_source(
        tmp_path, leaves=[0], just_stays=[0, 28], returns=[0, 29], late=[29]
    )
    # The columns are MAU and the counts of new, resurrected and churned clients.
    expected = {offset: (3, 0, 0, 0) for offset in range(28)}
    expected |= {0: (3, 3, 0, 0), 28: (1, 0, 0, 2), 29: (3, 1, 1, 0)}
    result_df = reports.desktop_growth_accounting(spark, source)
    assert_same_rows(
        result_df, [(day(offset), *counts) for offset, counts in expected.items()]
    )


def test_state_projection(spark, tmp_path):
    # Of 4 transitions from daily, 1 stays daily. Of 11 from weekly, 2 go to daily and 1 to monthly.
    # The only transition from monthly stays monthly. On day 8, a is monthly and b is daily.
    source = write_desktop_source(tmp_path, a=[0], b=[0, 1, 4, 8])
    counts_by_step = [
        (1, 0, 1, 0),
        (1 / 4, 3 / 4, 1, 0),
        (1 / 16 + 3 / 4 * 2 / 11, 3 / 16 + 3 / 4 * 8 / 11, 1 + 3 / 4 / 11, 0),
    ]
    expected = [
        (step, state, float(client_count))
        for step, counts in enumerate(counts_by_step)
        for state, client_count in zip(("daily", "weekly", "monthly", "lapsed"), counts)
    ]
    assert_same_rows(models.activity_state_projection(spark, source, steps=2), expected)


def test_new_profile_retention_is_attributed_to_first_day_product(spark, tmp_path):
    apps_by_client = {
        "back in another app": {0: "Wren", 7: "Sandbox"},
        "back too early": {0: "Wren", 6: "HeronTV"},
        "back too late": {0: "Wren", 14: "Wren"},
        "born outside": {0: "Sandbox", 13: "Wren"},
    }
    base_ping = {
        "os": "iOS",
        "profile_date": day(0).toordinal() - date(1970, 1, 1).toordinal(),
    }
    pings = [
        base_ping
        | {"client_id": client_id, DELIVERY_DATE: day(offset), "app_name": app}
        for client_id in apps_by_client
        for offset, app in apps_by_client[client_id].items()
    ]
    source = write_tables(tmp_path, {"core_pings": pings})
    result_df = reports.mobile_new_profile_retention(spark, source)
    assert_same_rows(result_df, [(day(0), "Heron Lite", 3, 1, 1 / 3)])
