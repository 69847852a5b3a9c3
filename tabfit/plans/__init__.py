"""The jobs. Each takes a session and an input folder, and returns its main result as a DataFrame.

Jobs that also write tables or reports take an `output_dir`; see `sources.outputs.OutputFolder`.
"""
