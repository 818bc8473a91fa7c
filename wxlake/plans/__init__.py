"""End-to-end jobs. Every public function here takes a Spark session and the
folder holding the input tables and returns the job's result DataFrame."""
