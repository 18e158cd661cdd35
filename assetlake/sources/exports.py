"""Landed CRM exports, read with declared schemas.

Each export is one Parquet dataset named after its object.  Reading with a
declared schema keeps derived tables stable: a column missing from a file reads
as NULL instead of changing the output schema, and no schema inference job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CASE_COLUMNS = (
    "Id STRING, CaseNumber STRING, AssetId STRING, OwnerId STRING, External_Service_Provider__c STRING, "
    "RecordTypeId STRING, Symptom__c STRING, Incident_Reason__c STRING, ParentId STRING, "
    "Technical_Contact_PSE__c STRING, AccountId STRING, ContactId STRING, Status STRING, Type STRING, "
    "Origin STRING, Create_Date__c STRING, CreatedDate STRING, Closed_Date__c STRING, ClosedDate STRING, "
    "LastModifiedDate STRING, Data_de_Intervencao__c STRING, Opened_Date__c STRING, "
    "Data_de_Inicio_da_Analise__c STRING, Data_de_Inicio_da_Resolucao__c STRING, "
    "Data_de_Inicio_de_Espera_por_Feedback__c STRING, Resolution_Date__c STRING, "
    "Data_de_Agendamento__c STRING, Data_Modificacao_Estado__c STRING, Custo__c DOUBLE, "
    "Sale_Value__c DOUBLE, Valor__c STRING, Intervention_Duration__c DOUBLE, Asset_Type__c STRING, "
    "Case_Reference_ID__c STRING, CreatedById STRING, Descricao_da_Solucao__c STRING, "
    "Descricao_do_Problema__c STRING, Last_Operator__c STRING, LastModifiedById STRING, Priority STRING, "
    "Solution_B2B__c STRING, Subject STRING, Incident_type__c STRING, Is_Case_Owner__c BOOLEAN, "
    "Reportado_por__c STRING, Tipo_de_Resolucao__c STRING, Description STRING, "
    "Tipo_de_Pedido_de_Operacao__c STRING, Descricao_PO__c STRING, Planeamento_de_Intervencao__c STRING, "
    "Teve_Intervencao_no_Local__c BOOLEAN, Reatribuido__c BOOLEAN, Format_Status__c STRING, "
    "Status_Pendente__c STRING"
)

#: Declared schema of every export, as Spark DDL.
EXPORT_SCHEMAS: dict[str, str] = {
    "crm_lookup": "Id STRING, object_type STRING, Name STRING, LastModifiedDate STRING",
    "crm_contact": (
        "Id STRING, Integration_ID__c STRING, Aux_Integration_Name__c STRING, AccountId STRING, "
        "Email STRING, LastModifiedDate STRING"
    ),
    "crm_account": (
        "Id STRING, Name STRING, Phone STRING, CAE__c STRING, LastModifiedDate STRING, NIPC__c STRING, "
        "Email__c STRING, Segment__c STRING, OwnerId STRING, Gestor_de_Servicos__c STRING, "
        "Aux_Nome_Concelho__c STRING, Aux_Concelho__c STRING, County__c STRING, Concelho__c STRING, "
        "Distrito__c STRING, District__c STRING, Address__c STRING, Postal_Code__c STRING"
    ),
    "crm_asset": (
        "Id STRING, Name STRING, AccountId STRING, District__c STRING, Installator_PSE__c STRING, "
        "OM_PSE__c STRING, Asset_Manager__c STRING, Tipo__c STRING, ProductFamily STRING, Country__c STRING, "
        "InstallDate STRING, LastModifiedDate STRING, ManufactureDate STRING, PurchaseDate STRING, "
        "UsageEndDate STRING, Cost_OM_Expected__c DOUBLE, Custo_de_equipamentos__c DOUBLE, "
        "Custo_de_Instalacao__c DOUBLE, Price STRING, Project_Cost__c DOUBLE, Quantity DOUBLE, "
        "Realized_OM_Cost__c DOUBLE, Realized_OM_value__c DOUBLE, AssetLevel DOUBLE, "
        "Contract_Serv_Value__c STRING, Margin_after_construction__c DOUBLE, Address__c STRING, City__c STRING, "
        "Contrato__c STRING, CPE__c STRING, CPE_Custom_RollUp__c STRING, CreatedById STRING, "
        "CurrencyIsoCode STRING, Description STRING, Equipment__c STRING, Familia_de_Produtos__c STRING, "
        "Fornecido_Por__c STRING, LastModifiedById STRING, LocationId STRING, Modelo_de_Negocio__c STRING, "
        "Operational_Assistant__c STRING, Origin__c STRING, Phase__c STRING, Product2Id STRING, "
        "ProductCode STRING, ProductDescription STRING, Quote__c STRING, Station_Id__c STRING, Status STRING, "
        "Zip_Code__c STRING"
    ),
    "crm_case": _CASE_COLUMNS,
    "crm_case_delta": _CASE_COLUMNS,
    "crm_tech_control": (
        "Id STRING, Name STRING, Asset__c STRING, Source__c STRING, "
        "Localizacao__c STRUCT<latitude: DOUBLE, longitude: DOUBLE>, Number_of_Charging_Stations__c DOUBLE, "
        "Number_of_Equipment_Installed_PIEE__c DOUBLE, CreatedDate STRING, LastModifiedDate STRING, "
        "CreatedById STRING, LastModifiedById STRING, SystemModstamp STRING, OwnerId STRING, IsDeleted BOOLEAN, "
        "CurrencyIsoCode STRING, Construction__c STRING, Product__c STRING, Gestao_de_Consumos__c STRING, "
        "Interconnection_Site__c STRING, Interconnection_Voltage_Level__c STRING, Installation_Type__c STRING, "
        "Mobi_E_Connection__c STRING, Technical_Observations__c STRING, Designacao_Local_Interligacao__c STRING, "
        "Nivel_Tensao__c STRING, TRE_OPC__c STRING, EV_Charge_Connection__c STRING, "
        "Responsibility_for_TRE__c STRING, Construction_Name__c STRING, Generate_Template__c BOOLEAN, "
        "Technical_Control_Template__c STRING, MOBI_E_DPC_Connection__c STRING, Quote__c STRING, "
        "Electric_Mobility_Type__c STRING, POD_Production__c STRING"
    ),
    "crm_equipment": (
        "Id STRING, Name STRING, Controlo_Tecnico__c STRING, Equipment_Type__c STRING, ID_Mobi_E__c STRING, "
        "Location__c STRUCT<latitude: DOUBLE, longitude: DOUBLE>, Location__Latitude__s DOUBLE, "
        "Location__Longitude__s DOUBLE, Number_of_Points__c DOUBLE, Potencia_kW__c STRING, N_Plugs__c DOUBLE, "
        "Power_kW_matrix__c DOUBLE, CreatedDate STRING, LastModifiedDate STRING, CreatedById STRING, "
        "LastModifiedById STRING, SystemModstamp STRING, CurrencyIsoCode STRING, RecordTypeId STRING, "
        "OtherBrand__c STRING, Model__c STRING, Warranty_years__c STRING, Accessibility__c STRING, "
        "Card_Number__c STRING, GPRS_ICCID__c STRING, Localization__c STRING, Serial_Number__c STRING, "
        "Observations__c STRING, Fixation_Type__c STRING, BrandModel__c STRING, Brand_and_Model_Name__c STRING, "
        "Material_Code__c STRING, Warranty_years_Matrix__c STRING, Exist_Serial_Number__c BOOLEAN"
    ),
    "crm_plug": (
        "Id STRING, Name STRING, Equipment__c STRING, Plug_ID__c STRING, Point_ID__c STRING, Power_kW__c DOUBLE, "
        "Connector_Type__c STRING, Component_Type__c STRING, Current_Type__c STRING, CreatedDate STRING, "
        "LastModifiedDate STRING, CreatedById STRING, LastModifiedById STRING, SystemModstamp STRING"
    ),
    "crm_asset_line": "Id STRING, Ativo__c STRING, Construction__c STRING, RecordTypeId STRING, LastModifiedDate STRING",
    "crm_construction": (
        "Id STRING, Name STRING, Stage__c STRING, Construction_Current_Status__c STRING, "
        "Project_Manager_Team__c STRING, Product2__c STRING, Country__c STRING, LastModifiedDate STRING"
    ),
    "crm_operational_control": (
        "Id STRING, Name STRING, Construction__c STRING, Changeover_Date_Asset_Management__c STRING, "
        "Installation_Power_Date__c STRING, LastModifiedDate STRING"
    ),
}


#: The station export as extracted again later, and case changes as they landed.
EXPORT_SCHEMAS["crm_asset_later"] = EXPORT_SCHEMAS["crm_asset"]
EXPORT_SCHEMAS["crm_asset_history"] = "Id STRING, AssetId STRING, Field STRING, OldValue STRING, NewValue STRING, CreatedDate STRING, CreatedById STRING"
EXPORT_SCHEMAS["crm_case_landing"] = f"{_CASE_COLUMNS}, landing_no BIGINT, landed_at STRING"


def export_fields(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of an export's declared schema, in order."""
    fields, depth, start, ddl = [], 0, 0, EXPORT_SCHEMAS[name]
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            column, kind = ddl[start:i].strip().split(" ", 1)
            fields.append((column, kind))
            start = i + 1
    return fields


def export_path(export_dir: str, name: str) -> str:
    return f"{export_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """One landed export with its declared schema."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(export_path(export_dir, name))


def scan_object(spark: SparkSession, path: str, where=None, fmt: str = "parquet") -> DataFrame:
    """Every column an exported object has, discovered from the data, with an optional predicate.

    ``where`` is a Column or SQL text; it is applied lazily, so Catalyst pushes it
    into the scan.  Without it every row is returned.
    """
    df = spark.read.format(fmt).load(path)
    return df if where is None else df.where(where)


class Exports:
    """The set of landed exports of one extraction, read lazily by name."""

    def __init__(self, spark: SparkSession, export_dir: str):
        self.spark = spark
        self.export_dir = export_dir.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, item: str) -> DataFrame:
        name = f"crm_{item}"
        if name not in EXPORT_SCHEMAS:
            raise AttributeError(item)
        if name not in self._frames:
            self._frames[name] = read_export(self.spark, self.export_dir, name)
        return self._frames[name]

    def replacing(self, **frames: DataFrame) -> Exports:
        """The same exports with some objects read from elsewhere, for example
        ``replacing(asset=newer_assets)``."""
        other = Exports(self.spark, self.export_dir)
        other._frames = self._frames | {f"crm_{name}": frame for name, frame in frames.items()}
        return other

    def table(self, name: str) -> DataFrame:
        return getattr(self, name.removeprefix("crm_"))
