"""Jobs and reports, by subject.

Each takes a session and a source of tables, and returns a DataFrame. A job that writes also takes a
``target``; without one it makes a trial run in the shared scratch folder.
"""
