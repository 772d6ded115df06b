"""Table-level jobs: each reads the stored tables under a root folder and composes operators.

Every public function here takes ``(spark, root)`` (plus keyword parameters) and returns a
DataFrame; jobs with side effects (publishing runs, rewriting tables) take their output
locations as arguments.
"""
