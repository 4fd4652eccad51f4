"""Reference implementations of the fund analytics jobs."""

import statistics
from collections import defaultdict
from decimal import localcontext
from fractions import Fraction
from itertools import pairwise, product

from tests.brute_force import terms as t


def fund_answers(tables, *types):
    projects = t.current_projects(tables)
    for answer in t.answers(t.current_responses(tables), *types):
        project = projects.get(answer["project_id"])
        if project and project["entity_id"] is not None:
            yield answer | {
                name: project[name] for name in ("entity_id", "completed_at")
            }


def components(keys_by_node):
    """Map each node to its connected component, treating nodes that share a key as adjacent."""
    nodes_by_key = defaultdict(set)
    for node, keys in keys_by_node.items():
        for key in keys:
            nodes_by_key[key].add(node)
    component_by_node = {}
    for start in keys_by_node:
        component, frontier = set(), set() if start in component_by_node else {start}
        while frontier:
            component |= frontier
            neighbors = (
                nodes_by_key.pop(key, ())
                for node in frontier
                for key in keys_by_node[node]
            )
            frontier = set().union(*neighbors) - component
        component_by_node |= dict.fromkeys(component, component)
    return component_by_node


def _holdings_grids(tables):
    for answer in fund_answers(tables):
        if answer["subsection_name"] == "Holdings" and t.is_grid(answer["grid"]):
            yield answer


def _holdings(answer):
    grid = answer["grid"]
    for row_pos, (_, row) in enumerate(t.data_rows(grid)):
        if isinstance(row, list) and t.trim(t.get_cell(grid, row, "Asset")):
            yield {
                **answer,
                **{
                    h.lower(): t.trim(t.get_cell(grid, row, h))
                    for h in ("Asset", "Sector", "Region")
                },
                "row_pos": row_pos,
                "amount": t.number(t.get_cell(grid, row, "Value")),
                "stake": t.number(t.get_cell(grid, row, "Stake")),
            }


def _reports_by_fund(tables):
    completed = [answer for answer in _holdings_grids(tables) if answer["completed_at"]]
    sort_key = t.sort_key("completed_at", "project_id", "record_pos", "item_pos")
    for answers in t.group_by(sorted(completed, key=sort_key), "entity_id").values():
        yield list({answer["project_id"]: answer for answer in answers}.values())


def _sum_holdings(holdings):
    amounts = [Fraction(row["amount"]) for row in holdings if row["amount"] is not None]
    return sum(amounts) if amounts else None


def fund_holdings(tables):
    for reports in _reports_by_fund(tables):
        yield from _holdings(reports[-1])


def holding_changes(tables):
    for previous, current in (
        pair for reports in _reports_by_fund(tables) for pair in pairwise(reports)
    ):
        before, after = (
            t.group_by(
                ({**h, "asset": h["asset"].lower()} for h in _holdings(report)), "asset"
            )
            for report in (previous, current)
        )
        for asset in {*before, *after}:
            old = _sum_holdings(before[asset])
            new = _sum_holdings(after[asset])
            change = "revalued" if before[asset] else "acquired"
            change = change if after[asset] else "disposed"
            if change != "revalued" or (None not in (old, new) and old != new):
                diff = {"change": change, "old_amount": old, "new_amount": new}
                yield {
                    **current,
                    **diff,
                    "asset": asset,
                    "previous_id": previous["project_id"],
                }


def sector_exposure(tables):
    groups = defaultdict(list)
    for holding in fund_holdings(tables):
        sector, region = (
            (holding[name] or "unknown").lower() for name in ("sector", "region")
        )
        for key in product((sector, None), (region, None)):
            groups[key].append(holding)
    for (sector, region), holdings in groups.items():
        yield {
            "sector": sector,
            "region": region,
            "n_holdings": len(holdings),
            "n_funds": len({row["entity_id"] for row in holdings}),
            "total_value": _sum_holdings(holdings),
        }


def shared_holding_groups(tables):
    assets_by_fund = defaultdict(set)
    for answer in _holdings_grids(tables):
        for holding in _holdings(answer):
            assets_by_fund[answer["entity_id"]].add(holding["asset"].lower())
    for fund_id, component in components(assets_by_fund).items():
        counts = {
            "n_assets": len(assets_by_fund[fund_id]),
            "n_entities": len(component),
        }
        yield {"entity_id": fund_id, "group_id": min(component), **counts}


def entity_lineage(tables):
    projects_by_entity = defaultdict(set)
    for row in tables["project_records"] + tables["keyed_projects"]:
        if row["entity_id"] is not None:
            projects_by_entity[row["entity_id"]] |= {row["id"]} - {None}
    for entity_id, component in components(projects_by_entity).items():
        n_projects = len(
            set().union(*(projects_by_entity[member] for member in component))
        )
        counts = {"n_entities": len(component), "n_projects": n_projects}
        yield {"entity_id": entity_id, "lineage_id": min(component), **counts}


def _time_series_by_fund(tables, response_type):
    observations = []
    for answer in fund_answers(tables, response_type):
        for position, point in enumerate(t.elements(answer["parsed"])):
            period = t.date(t.field(point, "period"))
            amount = t.number(t.field(point, "amount"))
            if None not in (period, amount):
                parsed_point = {
                    "position": position,
                    "period": period,
                    "amount": Fraction(amount),
                }
                observations.append(answer | parsed_point)
    sort_key = t.sort_key(
        "period", "updated_at", "project_id", "record_pos", "item_pos", "position"
    )
    for fund_observations in t.group_by(
        sorted(observations, key=sort_key), "entity_id"
    ).values():
        yield list(t.group_by(fund_observations, "period").values())


def aum_history(tables):
    for periods in _time_series_by_fund(tables, "type_aumtable"):
        for previous, observations in zip([None, *periods], periods):
            yield {
                **observations[-1],
                "n_statements": len(observations),
                "restated": len({observation["amount"] for observation in observations})
                > 1,
                "change": previous
                and observations[-1]["amount"] - previous[-1]["amount"],
            }


def track_record_stats(tables):
    for periods in _time_series_by_fund(tables, "type_returntable"):
        returns = [float(observations[-1]["amount"]) for observations in periods]
        growth = peak = min_peak_ratio = 1.0
        for return_pct in returns:
            growth *= 1 + return_pct / 100
            peak = max(peak, growth)
            min_peak_ratio = min(min_peak_ratio, growth / peak)
        yield {
            "entity_id": periods[0][0]["entity_id"],
            "n_periods": len(periods),
            "first_period": periods[0][0]["period"],
            "last_period": periods[-1][0]["period"],
            "growth": growth,
            "worst_ratio": min_peak_ratio,
            "volatility": statistics.stdev(returns) if len(returns) > 1 else None,
        }


def _reported_sizes(answer):
    number = t.number(answer["parsed"])
    if (answer["text"] or "").startswith("Net asset value") and number is not None:
        yield "nav", number
    if answer["subsection_name"] == "Holdings" and t.is_grid(grid := answer["grid"]):
        rows = [row for _, row in t.data_rows(grid) if isinstance(row, list)]
        values = [
            n
            for row in rows
            if (n := t.number(t.get_cell(grid, row, "Value"))) is not None
        ]
        with localcontext(prec=40):
            total = sum(values) if values else None
        yield "holdings_total", total
    if answer["response_type"] == "type_aumtable":
        points = {
            period: amount
            for point in t.elements(answer["parsed"])
            if (period := t.date(t.field(point, "period")))
            and (amount := t.number(t.field(point, "amount"))) is not None
        }
        if points:
            yield from zip(("aum_period", "aum"), max(points.items()))


def fund_size_reconciliation(tables):
    size_fields = ("nav", "holdings_total", "aum")
    answers = t.group_by(t.answers(t.current_responses(tables)), "project_id")
    for project_id, project in t.current_projects(tables).items():
        row = {**project, **dict.fromkeys([*size_fields, "aum_period"])}
        for answer in sorted(
            answers[project_id], key=t.sort_key("record_pos", "item_pos")
        ):
            row.update(_reported_sizes(answer))
        sizes = [Fraction(row[name]) for name in size_fields if row[name] is not None]
        if project["completed_at"] and len(sizes) >= 2:
            gap = max(sizes) - min(sizes)
            max_abs_size = max(map(abs, sizes))
            yield {
                **row,
                "gap_share": float(gap / max_abs_size) if max_abs_size else None,
            }
