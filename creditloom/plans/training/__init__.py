"""Jobs that fit boosted trees and score applicants.

Each job trains up to its preset's number of boosting rounds. ``rounds`` overrides the limit, e.g. for a quick test run.
"""
