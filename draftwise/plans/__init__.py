"""Complete jobs. Each public function reads the tables it needs from a folder."""
