"""Prepare crawled text as training data for language models.

Operators take and return DataFrames. Unless documented otherwise, they return one output row per
input row, pass other columns through, and overwrite existing columns that share a name with an
output column. Empty input produces empty output. Nothing else in the library depends on this
package.
"""

from nudgescan.workers import register_module_by_value

register_module_by_value(__name__)
