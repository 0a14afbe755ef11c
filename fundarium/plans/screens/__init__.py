"""The ten standard company screens, and the job that publishes them."""
