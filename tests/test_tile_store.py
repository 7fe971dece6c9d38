"""Training batches read from the tile store."""
from lamina.sources.tile_store import stored_pixels, touching, write_tile_store
from pyspark.sql import Row
from pyspark.sql import functions as F


def test_only_touched_tiles_are_read(spark, tmp_path, capsys):
    pixels = spark.range(0, 40 * 60 * 50).select((F.col("id") % 40).alias("case_id"), F.lit(0).alias("z"), (F.col("id") / 40 % 60).cast("int").alias("y"),
                                                 (F.col("id") / 2400).cast("int").alias("x"), F.lit(1.0).alias("value"), F.lit(0).alias("label"))
    write_tile_store(pixels, str(tmp_path / "s"), tile=(10, 10))
    wanted = touching([Row(case_id=7, z=0, corner_y=-5, corner_x=15)], (20, 10), (10, 10))
    read = stored_pixels(spark, str(tmp_path / "s"), wanted)
    read.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters"))
    for part in ("EqualTo(case_id,7)", "GreaterThanOrEqual(tile_y,-1)", "LessThanOrEqual(tile_y,1)", "GreaterThanOrEqual(tile_x,1)", "LessThanOrEqual(tile_x,2)"):
        assert part in pushed
    found = {(r["case_id"], r["y"], r["x"]) for r in read.collect()}
    assert found == {(7, y, x) for y in range(20) for x in range(10, 30)}
