"""Runnable batch jobs.

Every public function in these modules takes a session and the folder of the source tables, then
keyword options, and returns a DataFrame. Jobs that store something take ``output_dir``; without
one they write to a new folder under the session's shared scratch folder. To work on what they
stored, give a later job ``[source folder, output_dir]`` in place of the source folder.

``sql/`` states the result of each deterministic job in plain SQL, which the tests hold it to.
"""
