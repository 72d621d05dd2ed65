"""Batch jobs: each reads its inputs by name, runs a plan and returns the result.

Every job takes a session and a ``source``, the folder or folders of its inputs. One that writes
also takes ``output``, the folder of its tables; without it, the job makes a trial run in scratch
space. The folder ``sql`` restates the results in plain DuckDB SQL, as a second opinion for tests.
"""
