"""Named jobs over a folder of report tables, each beside the SQL statement of its result.

Modules: ``overview``, ``causes``, ``environment``, ``temporal``, ``areas``, ``severity``,
``models``, ``uploads``, ``versions`` and ``run_all`` (the scheduled run of every page).
"""
