"""Jobs over a landing folder, each taking (spark, landing_root): batch, store and refresh jobs."""
