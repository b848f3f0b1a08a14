"""reviewlens: Spark jobs for business listings, their reviews and a friendship graph.

The package is organised by what each module does:

* ``sources``   - readers for the stored tables, the landing batch and delimited files,
                  and the CSV writers;
* ``functions`` - column expressions shared by many jobs (base64 review bodies,
                  epoch-second review times, category lists, landing-line fields);
* ``operators`` - DataFrame-to-DataFrame analyses (review, listing and graph
                  statistics, joins, rankings, sketches, iterative graph algorithms);
* ``plans``     - runnable jobs that read a table folder and return a result,
                  including the report jobs that also write their answers;
* ``streaming`` - Structured Streaming versions of the running counts and loaders.

Every operator builds a lazy plan; nothing triggers a Spark action except the
jobs in ``plans`` and ``streaming`` that write output.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
