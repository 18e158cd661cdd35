"""Physical plans of the table builders: no pair-producing joins, no
row-at-a-time Python, filters and projections pushed into the scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assetlake.plans import tables as T
from assetlake.sources.exports import Exports

AS_OF = dt.date(2027, 1, 5)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def builders(ex):
    scope = T.scope_keys(ex.asset)
    controls = T.technical_controls(ex.tech_control, scope)
    equipment = T.equipment(ex.equipment, controls, ex.asset)
    incidents = T.incidents(ex.case, scope, ex.lookup, ex.account, AS_OF)
    work_orders = T.work_orders(ex.case, scope, ex.lookup, ex.account, ex.contact)
    return {
        "ativos": T.assets(ex.asset, ex.lookup, ex.account),
        "empresa": T.companies(ex.asset, ex.account, ex.lookup),
        "obra": T.constructions(ex.asset_line, scope, ex.construction, ex.operational_control, ex.lookup),
        "ct_me": controls,
        "equipamentos_me": equipment,
        "tomadas_me": T.plugs(ex.plug, equipment),
        "pedidos_operacao": work_orders,
        "eventos": T.ownership(incidents, work_orders, AS_OF),
        "sintomas_eventos_pai": T.parent_symptoms(incidents, ex.case, ex.lookup),
    }


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    ex = Exports(spark, f"{data_dir}/sf0.001")
    return {name: physical_plan(df) for name, df in builders(ex).items()}


@pytest.mark.parametrize(
    "name",
    ["ativos", "empresa", "obra", "ct_me", "equipamentos_me", "tomadas_me", "pedidos_operacao", "eventos", "sintomas_eventos_pai"],
)
def test_no_pair_joins_and_no_row_python(plans, name):
    plan = plans[name]
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name != "ativos":
        assert "ArrowEvalPython" not in plan


def test_scope_filter_reaches_the_asset_scan(plans):
    assert "EqualTo(Tipo__c,Posto de carregamento)" in plans["ativos"]


def test_narrow_projection_prunes_the_case_scan(spark, data_dir):
    ex = Exports(spark, f"{data_dir}/sf0.001")
    keys = T.incidents(ex.case, T.scope_keys(ex.asset), ex.lookup, ex.account, AS_OF).select("case_id", F.col("Status"))
    plan = physical_plan(keys)
    scans = [line for line in plan.splitlines() if "crm_case.parquet" in line or "FileScan" in line and "Descricao" in line]
    assert scans
    assert all("Descricao_do_Problema__c" not in line for line in scans)
