"""Plain-Python sequential models of the posting and reconciliation rules, used as the
brute-force reference for the distributed operators."""

from __future__ import annotations

from decimal import Decimal


def post_sequentially(items: dict[str, tuple], notes: dict[str, tuple], events: list[tuple],
                      key) -> tuple[dict, dict]:
    """items: sku -> (physical, declared); notes: name -> (is_lending, lines); events:
    (event_id, note, action, event_ts, received_ts). One event at a time in ``key`` order."""
    bal = {s: [Decimal(p or 0), Decimal(d or 0)] for s, (p, d) in items.items()}
    seen, status = set(), {}
    for ev in sorted(events, key=key):
        eid, name, action = ev[0], ev[1], ev[2]
        if eid in seen:
            continue
        seen.add(eid)
        if name not in notes:
            continue
        lending, lines = notes[name]
        lines = lines or []
        st = status.get(name)
        if action == "submit":
            if st is not None:
                continue
            reason = None
            if any(it not in bal for it, _ in lines):
                reason = "unknown_item"
            elif any(q is None or q <= 0 for _, q in lines):
                reason = "bad_quantity"
            else:
                need: dict[str, Decimal] = {}
                for it, q in lines:
                    need[it] = need.get(it, Decimal(0)) + Decimal(q)
                if any(bal[i][0] - q < 0 or bal[i][1] - (0 if lending else q) < 0
                       for i, q in need.items()):
                    reason = "negative_stock"
                else:
                    for i, q in need.items():
                        bal[i][0] -= q
                        if not lending:
                            bal[i][1] -= q
            status[name] = {"submit": eid, "accepted": reason is None, "reason": reason,
                            "cancelled": False}
        elif action == "cancel":
            if st is None or st["cancelled"]:
                continue
            st["cancelled"] = True
            if st["accepted"]:
                for it, q in lines:
                    bal[it][0] += Decimal(q)
                    if not lending:
                        bal[it][1] += Decimal(q)
    verdicts = {n: (s["submit"], s["accepted"], s["reason"], s["accepted"] and s["cancelled"])
                for n, s in status.items()}
    return {s: (v[0], v[1]) for s, v in bal.items()}, verdicts


def fifo_sequentially(gaps: list[tuple], decls: list[tuple]) -> dict[tuple, Decimal]:
    """gaps: (name, product, deadline, open_qty); decls: (name, product, date, quantity).
    Returns (gap, declaration) -> allocated quantity."""
    out: dict[tuple, Decimal] = {}
    for product in {g[1] for g in gaps}:
        gs = sorted([g for g in gaps if g[1] == product], key=lambda g: (g[2], g[0]))
        ds = sorted([d for d in decls if d[1] == product], key=lambda d: (d[2], d[0]))
        left = [Decimal(d[3]) for d in ds]
        j = 0
        for g in gs:
            need = Decimal(g[3])
            while need > 0 and j < len(ds):
                take = min(need, left[j])
                if take > 0:
                    out[(g[0], ds[j][0])] = out.get((g[0], ds[j][0]), Decimal(0)) + take
                need -= take
                left[j] -= take
                if left[j] == 0:
                    j += 1
    return out
