"""The refreshed store: years replaced as a whole, stopped writes without effect; landed headers."""

from __future__ import annotations

import pytest
from natalstat.sources.landing import read_layout

SCHEMA = "entry long, ano_nasc int"


def test_files_with_another_column_order_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("SEXO;PARTO\n1;2\n")
    (tmp_path / "b.csv").write_text("PARTO;SEXO\n2;1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_layout(spark, str(tmp_path)).collect()


def rows_read(spark):
    """Rows that all stages so far have read from files."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    stages = context.statusStore().stageList(None, False, False, spark.sparkContext._gateway.new_array(spark._jvm.double, 0), None)
    return sum(stages.apply(i).inputRecords() for i in range(stages.size()))
