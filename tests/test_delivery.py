"""Delivery through the in-process collector and a stubbed HTTP adapter."""

import json
import time

import pytest
import requests


class _StubAdapter(requests.adapters.BaseAdapter):
    """Answers every request in-process and records the headers it saw."""

    seen = []

    def send(self, request, **kwargs):
        self.seen.append(dict(request.headers))
        if "down" in request.url:
            raise requests.exceptions.ConnectionError("no route to host")
        resp = requests.models.Response()
        resp.status_code = 202
        resp._content = b'{"status":"accepted"}'
        resp.url = request.url
        resp.request = request
        return resp

    def close(self):
        pass


def test_ship_package(spark):
    import zipfile

    from clickforge.session import ship_package

    path = ship_package(spark)
    names = zipfile.ZipFile(path).namelist()
    assert "clickforge/operators/delivery.py" in names and "clickforge/__init__.py" in names


def made_up_outbox(spark, users, per_user, first=0):
    """Invented outbox rows; every user has as many events as the others."""
    rows = [(u * 1000 + n, 1, u, 1, n, f"event-{u}{n}a", "{}") for u in users for n in range(first, first + per_user)]
    return spark.createDataFrame(rows, "outbox_id long, run_id long, user_id long, session_no long, nav_id long, "
                                       "event_id string, body string")
