"""Load XML Schemas (XSDs), distribute them to executors, and list their declarations."""

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from xml.etree.ElementTree import Element, fromstring

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources import storage

_XS_NAMESPACES = {"xs": "http://www.w3.org/2001/XMLSchema"}

# Constructs whose content model is not a single fixed sequence of elements plus a set of attributes.
_UNSUPPORTED_CONSTRUCTS = (
    "choice",
    "all",
    "any",
    "group",
    "attributeGroup",
    "complexContent",
    "simpleContent",
    "sequence/xs:sequence",
    "attribute[@use='prohibited']",
    "*[@ref]",
)

# Constructs, and their allowed attributes, that add no constraints beyond those captured by a Declaration.
_SUPPORTED_ATTRIBUTES = {
    "schema": {"attributeFormDefault", "elementFormDefault"},
    "element": {"name", "type", "minOccurs", "maxOccurs"},
    "complexType": {"name"},
    "sequence": set(),
    "attribute": {"name", "type", "use"},
    "annotation": set(),
    "documentation": set(),
}


class Declaration(NamedTuple):
    """An element or attribute declared for a record, at a location such as ``Address/City`` or ``@Id``.

    ``type_name`` is the type of its text content; it is empty for a complex element with attributes or children.
    """

    location: str
    type_name: str
    min_occurs: int
    max_occurs: float

    @property
    def name(self) -> str:
        """The element or attribute name as it appears in the XML."""
        return self.location.rpartition("/")[2].lstrip("@")

    @property
    def parent(self) -> str:
        """The location of the parent element; empty if the parent is the record root."""
        return self.location.rpartition("/")[0]

    @property
    def is_attribute(self) -> bool:
        """Whether this is an attribute rather than an element."""
        return "@" in self.location

    @property
    def path(self) -> str:
        """The flattened column name, such as ``Address.City`` or ``_Id``."""
        return self.location.replace("/", ".").replace("@", "_")


@dataclass(frozen=True)
class Xsd:
    """The XML Schema for a single record, stored as text."""

    text: str

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Xsd":
        """Load the schema from ``path``, which does not need to be accessible to executors."""
        return cls(storage.read_text(spark, path))

    @classmethod
    def from_registry(cls, schemas: DataFrame, name: str) -> "Xsd":
        """Look up the schema ``name`` in a registry table with ``schema_name`` and ``xsd`` columns."""
        row = schemas.filter(F.col("schema_name") == name).select("xsd").first()
        if row is None:
            raise LookupError(f"There is no XML schema called {name!r}")
        return cls(row.xsd)

    def publish(self, spark: SparkSession) -> str:
        """Write the schema to shared storage, where every executor can load it, and return the path.

        Executors cache schemas by path indefinitely, so repeated calls, such as one per micro-batch, reuse the path.
        """
        path = f"{storage.work_folder(spark, self._folder_name)}/record.xsd"
        if not storage.exists(spark, path):
            storage.write_text(spark, path, self.text)
        return path

    @property
    def row_tags(self) -> list[str]:
        """The names of the top-level elements, each of which can be a record root."""
        return [
            element.get("name")
            for element in self._root.findall("xs:element", _XS_NAMESPACES)
        ]

    @property
    def is_plain(self) -> bool:
        """Whether the schema has no namespaces, facets, defaults or other rules that a Declaration cannot represent."""
        constructs = [
            (node.tag.rpartition("}")[2], node.attrib.keys())
            for node in self._root.iter()
        ]
        return all(
            name in _SUPPORTED_ATTRIBUTES and attributes <= _SUPPORTED_ATTRIBUTES[name]
            for name, attributes in constructs
        )

    def declarations(self, row_tag: str) -> list[Declaration]:
        """Return all elements and attributes declared under ``row_tag``, in order.

        Raises:
            ValueError: if the record is not declared as attributes and element sequences nested to a fixed depth.
        """
        if unsupported := [
            construct
            for construct in _UNSUPPORTED_CONSTRUCTS
            if self._root.findall(f".//xs:{construct}", _XS_NAMESPACES)
        ]:
            raise ValueError(
                f"Cannot list the declarations of a schema that uses {unsupported}"
            )
        record = self._root.find(f"xs:element[@name='{row_tag}']", _XS_NAMESPACES)
        if record is None:
            raise ValueError(f"The schema does not declare the element {row_tag!r}")
        return list(self._declared_in([record]))

    @cached_property
    def _folder_name(self) -> str:
        return f"xsd-{uuid.uuid4().hex}"

    @cached_property
    def _root(self) -> Element:
        return fromstring(self.text)

    def _declared_in(self, element_path: Sequence[Element]) -> Iterator[Declaration]:
        """Recursively yield the declarations under the last element of a path that starts at the record root."""
        if element_path[-1] in element_path[:-1]:
            raise ValueError(
                f"Cannot list the declarations of {element_path[-1].get('name')!r}, which holds itself"
            )
        prefix = "".join(element.get("name") + "/" for element in element_path[1:])
        for complex_type in self._complex_types(element_path[-1]):
            for attribute in complex_type.findall("xs:attribute", _XS_NAMESPACES):
                required = attribute.get("use") == "required"
                yield Declaration(
                    f"{prefix}@{attribute.get('name')}",
                    _type_name(attribute),
                    int(required),
                    1,
                )
            for child in complex_type.findall("xs:sequence/xs:element", _XS_NAMESPACES):
                type_name = "" if self._complex_types(child) else _type_name(child)
                max_occurs = (
                    math.inf
                    if child.get("maxOccurs") == "unbounded"
                    else int(child.get("maxOccurs", "1"))
                )
                yield Declaration(
                    prefix + child.get("name"),
                    type_name,
                    int(child.get("minOccurs", "1")),
                    max_occurs,
                )
                yield from self._declared_in([*element_path, child])

    def _complex_types(self, element: Element) -> list[Element]:
        """Return the element's inline or named complex type as a single-item list, or an empty list if text-only."""
        named_type_xpath = f"xs:complexType[@name='{_type_name(element)}']"
        return element.findall("xs:complexType", _XS_NAMESPACES) or self._root.findall(
            named_type_xpath, _XS_NAMESPACES
        )


def _type_name(declaration: Element) -> str:
    return declaration.get("type", "").rpartition(":")[2]
