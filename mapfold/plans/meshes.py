"""Jobs over triangle meshes (``mesh_faces``) and their vertex paint (``vertex_colors``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapfold.operators import coloring, mesh
from mapfold.plans.graphs import color_and_check_corners
from mapfold.session import checkpoint_root, scratch_path
from mapfold.sources import files

FACES = "mesh_faces"
SCANS = "scan_faces"
PAINT = "vertex_colors"


def _faces(spark: SparkSession, base: str) -> DataFrame:
    return files.read_table(spark, base, FACES)


def clean_mesh_faces(spark: SparkSession, base: str) -> DataFrame:
    """Distinct triangles with their smallest mesh id and the number of faces giving them."""
    return mesh.clean_faces(_faces(spark, base))


def mesh_overshared_sides(spark: SparkSession, base: str) -> DataFrame:
    """Sides on three or more distinct triangles, which a clean surface never has."""
    return mesh.overshared_sides(mesh.distinct_triangles(_faces(spark, base)))


def mesh_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected surface pieces of each scanned mesh, to spot split meshes and stray pieces."""
    checkpoint_root(spark)
    return mesh.surface_pieces(files.read_table(spark, base, SCANS))


def mesh_face_direction_job(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Faces of all meshes turned to agree with their neighbors, written to a folder with the pieces that can't agree.

    ``faces/`` has the turned faces and ``disagreeing/`` the pieces, which may be one-sided or badly scanned.
    """
    out = (output_dir or scratch_path(spark, "turned-faces")).rstrip("/")
    columns = ["mesh_id", "a", "b", "c"]
    checkpoint_root(spark)
    turned, disagreeing = mesh.turn_faces(_faces(spark, base).select(*columns).union(files.read_table(spark, base, SCANS).select(*columns)))
    files.write_files(turned, f"{out}/faces")
    files.write_files(disagreeing, f"{out}/disagreeing")
    return spark.read.parquet(f"{out}/faces")


def mesh_face_classes(spark: SparkSession, base: str) -> DataFrame:
    """For every triangle, how many distinct paint colors its corners show."""
    triangles = mesh.distinct_triangles(_faces(spark, base))
    return mesh.corner_color_classes(triangles, files.read_table(spark, base, PAINT))


def mesh_corner_colors(spark: SparkSession, base: str) -> DataFrame:
    """Vertex colors under which every triangle has three different corner colors (checked)."""
    return color_and_check_corners(mesh.distinct_triangles(_faces(spark, base)))


def color_mesh_faces(faces: DataFrame, output_dir: str) -> DataFrame:
    """Cleans faces, colors them so faces sharing a side differ, and writes them to ``output_dir``."""
    triangles = mesh.distinct_triangles(faces)
    colored = coloring.color_triangles(triangles)
    files.write_files(colored, output_dir)
    return faces.sparkSession.read.parquet(output_dir)


def mesh_face_coloring_job(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Raw mesh faces in, colored triangles written to a folder."""
    out = output_dir or scratch_path(spark, "mesh-face-colors")
    return color_mesh_faces(_faces(spark, base), out)
