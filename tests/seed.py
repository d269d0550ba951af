"""The six small seed tables of the original case study, in this library's names.

Product 1 and 2 are the two recipes; ingredients 1-12 are the toppings. Quoted
'null' is text, None is SQL NULL, exactly as the seed spells them.
"""

import datetime as dt
import os

from parcelsight.sources import schemas


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


RAW_LINES = [
    (1, 101, 1, "", "", ts("2020-01-01 18:05:02")),
    (2, 101, 1, "", "", ts("2020-01-01 19:00:52")),
    (3, 102, 1, "", "", ts("2020-01-02 23:51:23")),
    (3, 102, 2, "", None, ts("2020-01-02 23:51:23")),
    (4, 103, 1, "4", "", ts("2020-01-04 13:23:46")),
    (4, 103, 1, "4", "", ts("2020-01-04 13:23:46")),
    (4, 103, 2, "4", "", ts("2020-01-04 13:23:46")),
    (5, 104, 1, "null", "1", ts("2020-01-08 21:00:29")),
    (6, 101, 2, "null", "null", ts("2020-01-08 21:03:13")),
    (7, 105, 2, "null", "1", ts("2020-01-08 21:20:29")),
    (8, 102, 1, "null", "null", ts("2020-01-09 23:54:33")),
    (9, 103, 1, "4", "1, 5", ts("2020-01-10 11:22:59")),
    (10, 104, 1, "null", "null", ts("2020-01-11 18:34:49")),
    (10, 104, 1, "2, 6", "1, 4", ts("2020-01-11 18:34:49")),
]

RAW_DELIVERIES = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]

COURIERS = [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 8)), (4, dt.date(2021, 1, 15))]
PRODUCTS = [(1, "Meatlovers"), (2, "Vegetarian")]
RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
INGREDIENTS = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"), (6, "Mushrooms"),
               (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"), (11, "Tomatoes"),
               (12, "Tomato Sauce")]
RATINGS = [(1, 3), (2, 5), (3, 3), (4, 1), (5, 5), (7, 3), (8, 4), (10, 3)]

SEED = {
    "raw_lines": RAW_LINES, "raw_deliveries": RAW_DELIVERIES, "couriers": COURIERS, "products": PRODUCTS,
    "recipes": RECIPES, "ingredients": INGREDIENTS, "ratings": RATINGS,
}


def write_tables(spark, folder, tables):
    """Write each (name -> rows) table as ``<folder>/<name>.parquet`` with its declared schema."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
