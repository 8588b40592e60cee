from unittest import mock

from pyspark.sql import functions as F

from tests.support import rows, squad, table
from touchline.models import price_forecast


def test_model_scores_only_held_out_examples():
    history = [{"player_id": 1, "gw": gw, "price": 50 + gw // 2} for gw in range(1, 11)]
    scored_gameweeks = []

    def fake_predict(examples):
        scored_gameweeks.extend(gw for (gw,) in rows(examples, "gw"))
        return examples.withColumns(
            {name: F.lit(1 / 3) for name in price_forecast.PRICE_MOVE_COLUMNS.values()}
        )

    with mock.patch.object(price_forecast, "fit_trees", return_value=fake_predict):
        forecast = price_forecast.forecast_price_changes(
            table("appearances", history), table("picks", squad(1, [1]))
        )
    assert scored_gameweeks == [8, 9, 10, 11]
    assert forecast.quality.first()["scored_rows"] == 3
