"""Sequential model of the write rules: one command at a time, in seq order.

It states the rules as plainly as possible, with no cleverness, so the
set-based Spark jobs can be checked against it.
"""

from __future__ import annotations

from collections import defaultdict

STATES = ("Start", "Success", "Failure")


class School:
    def __init__(self, tables: dict[str, list[dict]], as_of=None):
        self.peers = {r["nickname"] for r in tables["peers"]}
        self.tasks = {r["title"]: r["max_xp"] for r in tables["tasks"]}
        self.checks = {r["id"]: r for r in tables["checks"]}
        self.by_peer_task = defaultdict(set)
        for r in self.checks.values():
            self.by_peer_task[(r["peer"], r["task"])].add(r["id"])
        self.p2p = defaultdict(list)
        for r in tables["p2p"]:
            self.p2p[r["check_id"]].append(dict(r))
        self.verter = defaultdict(list)
        for r in tables["verter"]:
            self.verter[r["check_id"]].append(dict(r))
        self.ledger = [dict(r) for r in tables["transferred_points"]]
        self.checks_base = max([r["id"] for r in tables["checks"]] or [0])
        self.p2p_base = max([r["id"] for r in tables["p2p"]] or [0])
        self.verter_base = max([r["id"] for r in tables["verter"]] or [0])
        self.as_of = as_of
        self.new_checks, self.new_p2p, self.new_verter = [], [], []

    # -- reviews
    def key_rows(self, checked, checking, task):
        return [r for cid in self.by_peer_task[(checked, task)] for r in self.p2p[cid] if r["checking_peer"] == checking]

    def review(self, c) -> bool:
        state = c["state"]
        if state not in STATES or c["checked_peer"] not in self.peers or c["checking_peer"] not in self.peers:
            return False
        if c["task"] not in self.tasks:
            return False
        rows = self.key_rows(c["checked_peer"], c["checking_peer"], c["task"])
        last = max(rows, key=lambda r: r["id"]) if rows else None
        is_open = last is not None and last["state"] == "Start"
        if state == "Start":
            if is_open:
                return False
            cid = self.checks_base + c["seq"]
            check = {"id": cid, "peer": c["checked_peer"], "task": c["task"], "date": self.as_of}
            self.checks[cid] = check
            self.by_peer_task[(check["peer"], check["task"])].add(cid)
            self.new_checks.append(check)
        else:
            if not is_open:
                return False
            cid = max(r["check_id"] for r in rows)
        row = {"id": self.p2p_base + c["seq"], "check_id": cid, "checking_peer": c["checking_peer"],
               "state": state, "time_us": c["time_us"]}
        self.p2p[cid].append(row)
        self.new_p2p.append(row)
        if state == "Start":
            self.pay(c["checking_peer"], c["checked_peer"], row["id"])
        return True

    def pay(self, checking, checked, first_id):
        hit = False
        for r in self.ledger:
            if r["checking_peer"] == checking and r["checked_peer"] == checked:
                r["points_amount"] += 1
                hit = True
        if not hit:
            self.ledger.append({"id": None, "checking_peer": checking, "checked_peer": checked, "points_amount": 1})

    # -- tests
    def target(self, peer, task, spec: bool):
        if spec:
            best, best_key = None, None
            for cid in self.by_peer_task[(peer, task)]:
                for r in self.p2p[cid]:
                    if r["state"] != "Success":
                        continue
                    d = self.checks[cid]["date"]
                    key = (d is not None, d, r["time_us"] is not None, r["time_us"], r["id"])
                    if best_key is None or key > best_key:
                        best, best_key = cid, key
            return best
        rows = [r for cid in self.by_peer_task[(peer, task)] for r in self.p2p[cid]]
        return max(rows, key=lambda r: r["id"])["check_id"] if rows else None

    def test(self, c, spec: bool = False) -> bool:
        target = self.target(c["checked_peer"], c["task"], spec)
        state = c["state"]
        if target is None or state not in STATES:
            return False
        if not any(r["state"] == "Success" for r in self.p2p[target]):
            return False
        tests = self.verter[target]
        has_start = any(r["state"] == "Start" for r in tests)
        has_result = any(r["state"] in ("Success", "Failure") for r in tests)
        if state == "Start" and has_start:
            return False
        if state != "Start" and (has_result or not has_start):
            return False
        row = {"id": self.verter_base + c["seq"], "check_id": target, "state": state, "time_us": c["time_us"]}
        tests.append(row)
        self.new_verter.append(row)
        return True

    # -- xp
    def award(self, r, spec: bool = False) -> bool:
        check = self.checks.get(r["check_id"])
        if check is None or check["task"] not in self.tasks or r["xp_amount"] is None:
            return False
        reviews = self.p2p.get(r["check_id"], [])
        tests = self.verter.get(r["check_id"], [])
        p = max(reviews, key=lambda x: x["id"])["state"] if reviews else None
        v = max(tests, key=lambda x: x["id"])["state"] if tests else None
        if spec:
            if not (p == "Success" and (not tests or v == "Success")):
                return False
        elif (p is not None and p != "Success") or (v is not None and v != "Success"):
            return False
        return r["xp_amount"] <= self.tasks[check["task"]]


def run_commands(school: School, commands: list[dict], kinds=("p2p", "verter"), spec=False) -> dict[int, bool]:
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        kind = c.get("kind", kinds[0] if len(kinds) == 1 else None)
        if kind == "p2p" and "p2p" in kinds:
            out[c["seq"]] = school.review(c)
        elif kind == "verter" and "verter" in kinds:
            out[c["seq"]] = school.test(c, spec)
        else:
            out[c["seq"]] = False
    return out
