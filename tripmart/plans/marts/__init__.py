"""Build, publish and maintain the star schema."""
